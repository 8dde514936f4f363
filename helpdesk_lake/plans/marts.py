"""Full refresh: build, write and check the nine support tables."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.config import DEFAULT_CONFIG, SupportConfig
from helpdesk_lake.operators import agents, conversations, quality, reports
from helpdesk_lake.plans.models import SupportModels
from helpdesk_lake.session import use_utc
from helpdesk_lake.sources.tables import read_table, write_table

# Layer and name of each stored table, in build order.
MART_LAYOUT = (
    ("staging", "stg_conversations"),
    ("staging", "stg_parts"),
    ("intermediate", "int_admin_messages"),
    ("intermediate", "int_conversation_first_response"),
    ("intermediate", "int_conversation_assignments"),
    ("marts", "dim_date"),
    ("marts", "dim_support_agents"),
    ("marts", "fct_conversations"),
    ("marts", "fct_agent_daily_activity"),
)
QUALITY_TABLE = ("checks", "quality_report")


def build_support_marts(
    raw_conversations: DataFrame,
    raw_parts: DataFrame,
    admins: DataFrame,
    root: str,
    cfg: SupportConfig = DEFAULT_CONFIG,
    grid_start: dt.date | None = None,
    as_of: dt.date | None = None,
    strict: bool = True,
    show_reports: bool = True,
    max_concurrent_writes: int = 4,
) -> DataFrame:
    """Build the nine tables, replace them under ``root``, then check them.

    Staged parts and staged conversations are written first and read back,
    so later models scan stored Parquet instead of re-running deduplication;
    the fact table is read back for the agent-day fact and the checks.
    Tables that do not depend on each other are written together: their
    jobs are submitted from a few threads and Spark's scheduler runs them side
    by side.  The reports read the stored facts alongside the last tables and
    are shown after the checks.  Checks run after the tables are written, so a
    failing check leaves them in place; in strict mode the run then raises.
    Returns one ``(table_name, n_rows)`` row per stored table, with the rows
    counted as they were written.
    """
    spark: SparkSession = raw_conversations.sparkSession
    use_utc(spark)
    schemas = {}
    written: dict[str, Observation] = {}

    def store(df: DataFrame, layer: str, name: str) -> None:
        schemas[name] = df.schema
        written[name] = Observation(name)
        write_table(df.observe(written[name], F.count(F.lit(1)).alias("n_rows")), root, layer, name)

    def store_all(tables: list[tuple[DataFrame, str, str]], shown: list[DataFrame] = ()) -> list[list[Row]]:
        """Write independent tables and collect the rows of ``shown``, their jobs submitted together."""
        with ThreadPoolExecutor(max_workers=max_concurrent_writes) as pool:
            writes = [pool.submit(store, *table) for table in tables]
            rows = [pool.submit(df.collect) for df in shown]
            for done in writes:
                done.result()
            return [done.result() for done in rows]

    def stored(layer: str, name: str) -> DataFrame:
        return read_table(spark, root, layer, name, schemas.get(name))

    built = SupportModels(raw_conversations, raw_parts, admins, cfg, grid_start, as_of)
    store_all(
        [
            (built.staged_conversations, "staging", "stg_conversations"),
            (built.staged_parts, "staging", "stg_parts"),
            (built.support, "marts", "dim_support_agents"),
            (built.calendar, "marts", "dim_date"),
        ]
    )
    stg_c = stored("staging", "stg_conversations")
    stg_p = stored("staging", "stg_parts")
    support = stored("marts", "dim_support_agents")

    stored_models = built.with_tables(staged_conversations=stg_c, staged_parts=stg_p, support=support)
    # The assignment table reads assignment rows only (the filter reaches the
    # Parquet scan); the fact table takes one fused aggregate over all events.
    store_all(
        [
            (stored_models.messages, "intermediate", "int_admin_messages"),
            (stored_models.assignments, "intermediate", "int_conversation_assignments"),
            (stored_models.facts, "marts", "fct_conversations"),
        ]
    )
    facts = stored("marts", "fct_conversations")
    messages = stored("intermediate", "int_admin_messages")
    shown = {
        "agent scorecard": agents.agent_scorecard(facts, support),
        "first response distribution": reports.frt_distribution(facts, cfg),
        "top tags": reports.top_tags(facts, 10),
    } if show_reports else {}
    report_rows = store_all(
        [
            (agents.agent_daily_activity(stored_models.spine, messages, facts, facts), "marts", "fct_agent_daily_activity"),
            (conversations.first_response_from_facts(facts), "intermediate", "int_conversation_first_response"),
        ],
        list(shown.values()),
    )

    report = quality.quality_report(
        facts, stg_c, stg_p, stored("intermediate", "int_conversation_first_response"), support, admins, cfg
    )
    store_all([(report, *QUALITY_TABLE)])
    stored_report = stored(*QUALITY_TABLE)
    if strict:
        quality.enforce_gate(quality.quality_gate(stored_report))

    for (title, df), rows in zip(shown.items(), report_rows):
        print(title)
        print(*(tuple(row) for row in [df.columns, *rows]), sep="\n")

    return spark.createDataFrame(
        [(name, written[name].get["n_rows"]) for _layer, name in MART_LAYOUT], "table_name string, n_rows bigint"
    )
