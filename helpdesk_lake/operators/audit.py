"""Audits of the raw exports and staged tables: versions, parse failures, referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.functions.metrics import count_true
from helpdesk_lake.functions.parsing import extract_rating, parse_export_timestamp
from helpdesk_lake.operators.staging import latest_by_key


def _version_counts(raw: DataFrame, name: str, null_group_survives: bool) -> DataFrame:
    """Stored rows, NULL ids, exact repeats, distinct ids and versions staging discards.

    Rows are first grouped by their whole content (copies combine map-side),
    so repeats and distinct ids come from one shuffle of distinct rows.
    """
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    agg = rows.agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("_copies"))), F.lit(0)).cast("bigint").alias("n_null_id"),
        F.count(F.lit(1)).alias("_n_distinct_rows"),
        F.count_distinct("id").alias("n_distinct_ids"),
    )
    kept_null = F.when(F.col("n_null_id") > 0, F.lit(1)).otherwise(F.lit(0)) if null_group_survives else F.lit(0)
    discarded_null = F.lit(0) if null_group_survives else F.col("n_null_id")
    return agg.select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "n_null_id",
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("_n_distinct_rows")).cast("bigint").alias("n_exact_duplicates"),
        "n_distinct_ids",
        (
            F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_distinct_ids") - kept_null - discarded_null
        ).cast("bigint").alias("n_superseded"),
    )


def export_version_audit(conversation_raw: DataFrame, part_raw: DataFrame) -> DataFrame:
    """One row per export: stored rows, NULL ids, exact repeats, distinct ids, superseded versions.

    Conversation staging drops NULL ids; part staging keeps one row for them.
    """
    return _version_counts(conversation_raw, "conversation_exports", False).unionByName(
        _version_counts(part_raw, "conversation_part_exports", True)
    )


def lenient_parse_failures(conversation_raw: DataFrame, part_raw: DataFrame) -> DataFrame:
    """Per lenient time column: kept versions with source text, and those staging turns to NULL."""
    conv = latest_by_key(conversation_raw.filter(F.col("id").isNotNull()), ["id"])
    rating = extract_rating("conversation_rating")
    conv_cols = conv.select(
        "waiting_since",
        parse_export_timestamp("waiting_since", strict=False).alias("_ws"),
        "snoozed_until",
        parse_export_timestamp("snoozed_until", strict=False).alias("_su"),
        rating["created_at_text"].alias("_csat_text"),
        rating["created_at"].alias("_csat"),
    )

    def pair(text: str, parsed: str):
        t = F.col(text)
        return [F.count(t).cast("bigint"), count_true(t.isNotNull() & F.col(parsed).isNull()).cast("bigint")]

    c = conv_cols.agg(
        *[
            e.alias(f"{n}_{i}")
            for n, (t, p) in {
                "ws": ("waiting_since", "_ws"),
                "su": ("snoozed_until", "_su"),
                "cs": ("_csat_text", "_csat"),
            }.items()
            for i, e in enumerate(pair(t, p))
        ]
    )
    conv_rows = c.select(
        F.inline(
            F.array(
                F.struct(F.lit("waiting_since").alias("column_name"), F.col("ws_0").alias("n_non_null"), F.col("ws_1").alias("n_unparsed")),
                F.struct(F.lit("snoozed_until").alias("column_name"), F.col("su_0").alias("n_non_null"), F.col("su_1").alias("n_unparsed")),
                F.struct(F.lit("csat_created_at").alias("column_name"), F.col("cs_0").alias("n_non_null"), F.col("cs_1").alias("n_unparsed")),
            )
        )
    )
    parts = latest_by_key(part_raw, ["id"]).select(
        "notified_at", parse_export_timestamp("notified_at", strict=False).alias("_na")
    )
    part_rows = parts.agg(
        F.lit("notified_at").alias("column_name"),
        F.count("notified_at").cast("bigint").alias("n_non_null"),
        count_true(F.col("notified_at").isNotNull() & F.col("_na").isNull()).cast("bigint").alias("n_unparsed"),
    )
    return conv_rows.unionByName(part_rows)


def _mention(admin_id: Column, conversation_id: Column, seen_at: Column, is_msg: Column, is_asg: Column) -> Column:
    """One candidate mention of an admin id."""
    return F.struct(
        admin_id.alias("admin_id"),
        conversation_id.alias("conversation_id"),
        seen_at.cast("timestamp").alias("seen_at"),
        is_msg.alias("is_msg"),
        is_asg.alias("is_asg"),
    )


def unknown_admin_ids(
    conversations: DataFrame, parts: DataFrame, admins: DataFrame
) -> DataFrame:
    """Admin ids seen as authors, assignment targets, final assignees or rated teammates
    that the admins table lacks, with their activity.

    Each table yields its mentions in one pass (an array of candidate structs,
    exploded), known ids are removed by a broadcast anti-join, and a single
    aggregate per id gives the figures.
    """
    msg = F.coalesce(F.col("is_message") & F.col("is_admin"), F.lit(False))
    no, yes = F.lit(False), F.lit(True)
    event_mentions = F.array(
        F.when(
            F.col("is_admin"),
            _mention(F.col("author_id"), F.when(msg, F.col("conversation_id")), F.when(msg, F.col("created_at")), msg, no),
        ),
        F.when(
            F.col("is_assignment") & (F.col("assigned_to_type") == "admin"),
            _mention(F.col("assigned_to_id"), F.col("conversation_id"), F.col("created_at"), no, yes),
        ),
    )
    no_time = F.lit(None)
    conversation_mentions = F.array(
        F.when(
            F.col("final_assignee_type") == "admin",
            _mention(F.col("final_assignee_id"), F.col("conversation_id"), no_time, no, no),
        ),
        _mention(F.col("csat_rated_teammate_id"), F.col("conversation_id"), no_time, no, no),
    )
    mentions = (
        parts.select(F.explode(event_mentions).alias("m"))
        .unionByName(conversations.select(F.explode(conversation_mentions).alias("m")))
        .select("m.*")
        .filter(F.col("admin_id").isNotNull())
    )
    known = admins.select("admin_id").distinct()
    unknown = mentions.join(known, "admin_id", "left_anti")
    return unknown.groupBy("admin_id").agg(
        count_true(F.col("is_msg")).cast("bigint").alias("n_messages"),
        count_true(F.col("is_asg")).cast("bigint").alias("n_assignments"),
        F.count_distinct("conversation_id").alias("n_conversations"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


def orphan_parts_check(conversations: DataFrame, parts: DataFrame) -> DataFrame:
    """One row: staged events whose conversation is missing, and events without a conversation id."""
    cid = F.col("conversation_id")
    per_conversation = parts.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("n_parts"), count_true(F.col("is_message") & F.col("is_admin")).alias("n_admin_messages")
    )
    ids = conversations.select("conversation_id", F.lit(True).alias("_known")).distinct()
    orphan = cid.isNotNull() & F.col("_known").isNull()
    total = lambda rows, number: F.coalesce(F.sum(F.when(rows, F.col(number))), F.lit(0)).cast("bigint")
    return per_conversation.join(ids, "conversation_id", "left").agg(
        total(orphan, "n_parts").alias("n_orphan_parts"),
        count_true(orphan).cast("bigint").alias("n_orphan_conversations"),
        total(cid.isNull(), "n_parts").alias("n_null_conversation_id"),
        total(orphan, "n_admin_messages").alias("n_orphan_admin_messages"),
    )
