"""What a weekly report showed when it was made, against what is known now.

Each stored version has a load time.  A version is the current one from the load
that brought it until one that brings a later version.  A week's report is made at
the end of the Monday after it, so load times matter only by the report they first
reach: one version per record and report is enough, however often a record was exported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpdesk_lake.config import DEFAULT_CONFIG, SupportConfig
from helpdesk_lake.functions.calendar import week_start
from helpdesk_lake.functions.metrics import csat_flags
from helpdesk_lake.functions.parsing import extract_actor, extract_dict_field, extract_rating, parse_export_timestamp
from helpdesk_lake.operators.conversations import first_response_columns, flag_support_targets
from helpdesk_lake.operators.reports import weekly_trend
from helpdesk_lake.operators.staging import LOAD_COLUMNS, VERSION_ORDER, latest_by_key


def first_report(loaded_at: Column) -> Column:
    """The first week (its Monday) whose report, made as the following Monday ends, includes a load."""
    return week_start(loaded_at - F.make_dt_interval(F.lit(1)))


def current_versions(raw: DataFrame) -> DataFrame:
    """Versions with ``_from`` and ``_until``: the reports in which each was its record's latest.

    ``_until`` is the first week in which a later version replaces it, or NULL.
    """
    content = F.xxhash64(*[F.col(c) for c in raw.columns if c not in LOAD_COLUMNS])
    dated = raw.withColumn("_from", first_report(F.col("_sdc_batched_at")))
    latest = latest_by_key(dated, ["id", "_from"]).withColumn("_order", F.struct(*VERSION_ORDER, content))
    by_report = Window.partitionBy("id").orderBy("_from")
    best_before = F.max("_order").over(by_report.rowsBetween(Window.unboundedPreceding, -1))
    newer = latest.withColumn("_best", best_before).filter("_best IS NULL OR _order > _best")
    return newer.withColumn("_until", F.lead("_from").over(by_report)).drop("_order", "_best")


def _current_in(week: Column) -> Column:
    return (F.col("_from") <= week) & (F.col("_until").isNull() | (week < F.col("_until")))


def facts_as_reported(
    raw_conversations: DataFrame, raw_parts: DataFrame, support: DataFrame, cfg: SupportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The columns of the fact table that weekly trends need, as known when each creation week was reported.

    Events are combined per conversation and period of validity before they meet
    the conversations, so one that owns a large share of them stays spread out.
    """
    created, week = F.col("conversation_created_at"), F.col("conversation_created_week")
    conversations = (
        current_versions(raw_conversations.filter("id IS NOT NULL"))
        .select(
            F.col("id").alias("conversation_id"),
            parse_export_timestamp("created_at", strict=False).alias("conversation_created_at"),
            extract_rating("conversation_rating")["rating"].alias("csat_rating"),
            "_from", "_until",
        )
        .withColumn("conversation_created_week", week_start(created))
        .filter(_current_in(week))
        .drop("_from", "_until")
    )
    parts = current_versions(raw_parts).select(
        "conversation_id",
        parse_export_timestamp("created_at", strict=False).alias("created_at"),
        ((F.col("part_group") == "Message") & (extract_actor("author")["type"] == "admin")).alias("is_reply"),
        F.when(F.col("part_group") == "Assignment", extract_dict_field("assigned_to", "id")).alias("assigned_to_id"),
        "_from", "_until",
    )
    known = flag_support_targets(parts, support).groupBy("conversation_id", "_from", "_until").agg(
        F.min(F.when(F.col("is_reply"), F.col("created_at"))).alias("reply"), F.max("_is_support_target").alias("support")
    )
    held = known.join(conversations.select("conversation_id", "conversation_created_week"), "conversation_id").filter(_current_in(week))
    rollup = held.groupBy("conversation_id", "conversation_created_week").agg(
        F.min("reply").alias("reply"), F.max("support").alias("is_handled_by_support")
    )
    return conversations.join(rollup, ["conversation_id", "conversation_created_week"]).select(
        "conversation_id",
        "conversation_created_week",
        "is_handled_by_support",
        *first_response_columns(created, F.col("reply"), cfg),
        *csat_flags(F.col("csat_rating"), cfg),
    )


def report_restatement(reported_facts: DataFrame, final_facts: DataFrame) -> DataFrame:
    """Per creation week: each figure of the weekly trend as reported, beside its final value.

    A week that one state lacks has volume 0 and no other figures there.
    """
    key, figures = "conversation_created_week", ("volume", "pct_under_5min", "pct_csat_positive", "median_frt_min")
    states = [
        weekly_trend(facts).select(key, *[F.col(c).alias(f"{state}_{c}") for c in figures])
        for state, facts in (("reported", reported_facts), ("final", final_facts))
    ]
    joined = states[0].join(states[1], key, "full")
    columns = [f"{state}_{c}" for c in figures for state in ("reported", "final")]
    volumes = {c: F.coalesce(c, F.lit(0)) for c in columns if c.endswith("_volume")}
    return joined.withColumns(volumes).select(key, *columns).orderBy(key)
