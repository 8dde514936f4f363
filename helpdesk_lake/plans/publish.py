"""Publish the dashboard views for other tools, and set bad export rows aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from helpdesk_lake.config import DEFAULT_CONFIG, SupportConfig
from helpdesk_lake.operators import agents, quarantine, reports
from helpdesk_lake.plans.marts import QUALITY_TABLE, build_support_marts
from helpdesk_lake.sources import exports
from helpdesk_lake.sources.tables import layer_path, read_table, stored, write_table

#: The columns that identify a row of each published view.
VIEW_KEYS = {
    "weekly_kpi_banner": ("conversation_created_week",),
    "agent_scorecard": ("agent",),
    "activity_heatmap": ("day_iso", "hour"),
    "weekly_trend": ("conversation_created_week",),
    "frt_distribution": ("frt_bucket",),
    "top_tags": ("tag_name",),
}
DASHBOARD_LAYER = "dashboard"


def dashboard_views(facts: DataFrame, support: DataFrame, cfg: SupportConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The six views of the dashboard over the stored fact table."""
    return {
        "weekly_kpi_banner": reports.weekly_kpi_banner(facts),
        "agent_scorecard": agents.agent_scorecard(facts, support),
        "activity_heatmap": reports.activity_heatmap(facts),
        "weekly_trend": reports.weekly_trend(facts),
        "frt_distribution": reports.frt_distribution(facts, cfg),
        "top_tags": reports.top_tags(facts),
    }


def _item(keys: tuple[str, ...]) -> Column:
    """A row's key as text; NULL if the key is."""
    texts = [F.col(k).cast("string") for k in keys]
    return texts[0] if len(texts) == 1 else F.concat_ws(":", *texts)


def published_numbers(views: dict[str, DataFrame]) -> DataFrame:
    """Every number of the views: one row per view row and numeric column outside its key."""
    out = None
    for name, view in views.items():
        keys = VIEW_KEYS[name]
        metrics = [f.name for f in view.schema if isinstance(f.dataType, NumericType) and f.name not in keys]
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        rows = view.select(F.lit(name).alias("view_name"), _item(keys).alias("item"), F.inline(pairs))
        out = rows if out is None else out.unionAll(rows)
    return out


def publish_dashboard(
    raw_conversations: DataFrame, raw_parts: DataFrame, admins: DataFrame, root: str, cfg: SupportConfig = DEFAULT_CONFIG, strict: bool = False
) -> DataFrame:
    """Refresh the marts below ``root``, then publish each view as ``<root>/dashboard/<view>``.

    The checks are printed and stored.  With ``strict`` a failing check ends the run
    after the marts are stored and before any view changes.  All views are computed
    aside first, so a run that fails on the way leaves every published one as it was;
    only then are they replaced, which copies a few hundred rows.  Returns the
    published numbers.
    """
    spark = raw_conversations.sparkSession
    build_support_marts(raw_conversations, raw_parts, admins, root, cfg, strict=strict, show_reports=False)
    for check in read_table(spark, root, *QUALITY_TABLE).collect():
        print(f"{check['test_name']}: {check['failures']}")

    facts, support = (read_table(spark, root, "marts", name) for name in ("fct_conversations", "dim_support_agents"))
    prepared = {name: stored(view, f"view-{name}") for name, view in dashboard_views(facts, support, cfg).items()}
    for name, view in prepared.items():
        write_table(view, root, DASHBOARD_LAYER, name)
    return published_numbers(prepared)


def quarantine_bad_exports(raw_conversations: DataFrame, raw_parts: DataFrame, root: str) -> DataFrame:
    """Split both exports into clean and quarantined rows, stored below ``root``.

    Clean rows go to ``<root>/clean/<export>.parquet``, unchanged, from where a refresh
    loads them like any landed export; the others to ``<root>/quarantine/<export>`` with
    all their columns and ``reasons``.  Every stored row lands on exactly one side.
    """
    spark = raw_conversations.sparkSession
    out = None
    for name, raw, rules in (
        (exports.CONVERSATION_EXPORT, raw_conversations, quarantine.CONVERSATION_RULES),
        (exports.PART_EXPORT, raw_parts, quarantine.PART_RULES),
    ):
        judged = quarantine.add_reasons(raw, *rules)
        judged.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(exports.table_path(layer_path(root, "clean", ""), name))
        write_table(judged.filter(F.size("reasons") > 0), root, "quarantine", name)
        bad = read_table(spark, root, "quarantine", name, judged.schema)
        rows = bad.select(F.lit(name).alias("export_name"), "id", "_sdc_sequence", "_sdc_batched_at", "reasons")
        out = rows if out is None else out.unionAll(rows)
    return out
