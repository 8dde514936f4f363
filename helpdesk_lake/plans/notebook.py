"""The analysis notebook as one job: build, check without stopping, compute every view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.config import DEFAULT_CONFIG, SupportConfig
from helpdesk_lake.operators import agents, quality, reports
from helpdesk_lake.plans.marts import QUALITY_TABLE, build_support_marts
from helpdesk_lake.sources.tables import read_table, write_table


def notebook_views(facts: DataFrame, messages: DataFrame, support: DataFrame, cfg: SupportConfig) -> dict[str, DataFrame]:
    """Every dashboard view, insight, FRT-versus-CSAT analysis and drill-down of the notebook."""
    scorecard = agents.agent_scorecard(facts, support)
    coverage = agents.agent_message_coverage(messages, support)
    return {
        "weekly_kpi_banner_inbound": reports.weekly_kpi_banner(facts, inbound=True),
        "agent_scorecard_status": agents.agent_scorecard_status(scorecard, cfg.kpi_good, cfg.kpi_warning),
        "activity_heatmap_all_time": reports.activity_heatmap(facts, last_days=None),
        "heatmap_matrix": reports.heatmap_matrix(reports.activity_heatmap(facts, last_days=None)),
        "frt_distribution": reports.frt_distribution(facts, cfg),
        "top_tags_10": reports.top_tags(facts, k=10),
        "weekly_trend_inbound": reports.weekly_trend(facts, inbound=True),
        "agent_message_coverage": coverage,
        "agent_workload_share": agents.agent_workload_share(coverage),
        "tag_share": reports.tag_share(facts),
        "weekday_performance": reports.weekday_performance(facts),
        "csat_response_rate": reports.csat_response_rate(facts),
        "csat_response_by_frt_band": reports.csat_response_by_frt_band(facts, cfg),
        "csat_by_frt_band": reports.csat_by_frt_band(facts, cfg),
        "frt_csat_correlation": reports.frt_csat_correlation(facts),
        "worst_rated_conversations": reports.worst_rated_conversations(facts),
    }


def notebook_analysis_run(
    raw_conversations: DataFrame,
    raw_parts: DataFrame,
    admins: DataFrame,
    root: str,
    cfg: SupportConfig = DEFAULT_CONFIG,
    grid_start: dt.date | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Build and store the tables, report the checks without stopping, then store every view.

    Views read the stored fact table and are written under ``<root>/views``.
    Returns one ``(view_name, n_rows)`` row per stored view, the checks'
    ``quality_report`` first.
    """
    spark: SparkSession = raw_conversations.sparkSession
    build_support_marts(
        raw_conversations, raw_parts, admins, root, cfg, grid_start, as_of, strict=False, show_reports=False
    )
    facts = read_table(spark, root, "marts", "fct_conversations")
    messages = read_table(spark, root, "intermediate", "int_admin_messages")
    support = read_table(spark, root, "marts", "dim_support_agents")
    views = {"quality_report": read_table(spark, root, *QUALITY_TABLE)}
    views["quality_gate"] = quality.quality_gate(views["quality_report"])
    views.update(notebook_views(facts, messages, support, cfg))
    for name, df in views.items():
        write_table(df, root, "views", name)
    counts = [
        read_table(spark, root, "views", name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("view_name"), "n_rows"
        )
        for name in views
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
