"""Data-quality checks on the built tables, each a failure count where zero passes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.config import DEFAULT_CONFIG, SupportConfig
from helpdesk_lake.functions.metrics import count_true


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(table_name, n_rows)`` row per table."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# Check expressions: each is an aggregate over one table giving the failure count.
def check_unique(key: str) -> Column:
    """Rows minus distinct non-NULL keys, so each NULL key and each repeat fails."""
    return (F.count(F.lit(1)) - F.count_distinct(F.col(key))).cast("bigint")


def check_range(col: str, lo: int, hi: int) -> Column:
    """Non-NULL values outside the inclusive range."""
    c = F.col(col)
    return count_true(c.isNotNull() & ~c.between(lo, hi)).cast("bigint")


def check_non_negative(col: str) -> Column:
    return count_true(F.col(col) < 0).cast("bigint")


def check_ordered(earlier: str, later: str) -> Column:
    """Rows whose ``later`` time is set and before ``earlier``."""
    return count_true(F.col(later).isNotNull() & (F.col(later) < F.col(earlier))).cast("bigint")


def check_implies(condition: Column, required: str) -> Column:
    """Rows meeting ``condition`` whose ``required`` column is NULL."""
    return count_true(condition & F.col(required).isNull()).cast("bigint")


def check_min_rows(n: int) -> Column:
    return F.when(F.count(F.lit(1)) < n, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def _evaluate_checks(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Evaluate several checks over one table in a single aggregate, one row per check."""
    agg = df.agg(*[expr.alias(f"_c{i}") for i, (_, expr) in enumerate(checks)])
    pairs = F.array(
        *[F.struct(F.lit(name).alias("test_name"), F.col(f"_c{i}").alias("failures")) for i, (name, _) in enumerate(checks)]
    )
    return agg.select(F.inline(pairs))


def check_expected_members(admins: DataFrame, support: DataFrame, cfg: SupportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected support ids (from the admins table) minus roster rows having such an id."""
    expected = admins.filter(F.col("team") == F.lit(cfg.support_team)).select("admin_id").distinct()
    n_expected = expected.agg(F.count(F.lit(1)).alias("_e"))
    n_present = support.join(expected, "admin_id", "left_semi").agg(F.count(F.lit(1)).alias("_p"))
    return n_expected.crossJoin(n_present).select(
        F.lit("dim_support_agents has the expected members").alias("test_name"),
        (F.col("_e") - F.col("_p")).cast("bigint").alias("failures"),
    )


def quality_report(
    facts: DataFrame,
    staged_conversations: DataFrame,
    staged_parts: DataFrame,
    responses: DataFrame,
    support: DataFrame,
    admins: DataFrame,
    cfg: SupportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The eleven checks, ordered by failures descending, then name.

    Each table is scanned by one aggregate holding all of its checks.
    """
    fact_checks = _evaluate_checks(
        facts,
        [
            ("fct_conversations.conversation_id is unique", check_unique("conversation_id")),
            ("csat_rating in [1, 5]", check_range("csat_rating", 1, 5)),
            ("frt_seconds >= 0", check_non_negative("frt_seconds")),
            ("resolution_minutes >= 0", check_non_negative("resolution_minutes")),
            ("closed_at >= conversation_created_at when set", check_ordered("conversation_created_at", "closed_at")),
            (
                "is_handled_by_support => first_support_assignee_id set",
                check_implies(F.col("is_handled_by_support"), "first_support_assignee_id"),
            ),
            (f"fct_conversations has at least {cfg.min_fact_rows} rows", check_min_rows(cfg.min_fact_rows)),
        ],
    )
    others = [
        _evaluate_checks(staged_conversations, [("stg_conversations.conversation_id is unique", check_unique("conversation_id"))]),
        _evaluate_checks(staged_parts, [("stg_parts.part_id is unique", check_unique("part_id"))]),
        _evaluate_checks(
            responses,
            [("int_conversation_first_response.conversation_id is unique", check_unique("conversation_id"))],
        ),
        check_expected_members(admins, support, cfg),
    ]
    out = fact_checks
    for o in others:
        out = out.unionByName(o)
    return out.orderBy(F.col("failures").desc(), F.col("test_name").asc())


def quality_gate(report: DataFrame) -> DataFrame:
    """One row: number of checks, total failures, and whether every check is exactly zero."""
    return report.agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("total_failures"),
        F.coalesce(F.bool_and(F.col("failures") == 0), F.lit(True)).alias("passed"),
    )


class QualityGateError(RuntimeError):
    """Raised by a strict run when a data check fails."""


def enforce_gate(gate: DataFrame) -> dict:
    """Collect the one-row gate and raise when it did not pass."""
    row = gate.first()
    outcome = row.asDict() if row is not None else {"n_tests": 0, "total_failures": 0, "passed": True}
    if not outcome["passed"]:
        raise QualityGateError(
            f"{outcome['n_tests']} checks ran; failures total {outcome['total_failures']}"
        )
    return outcome
