"""Approximate aggregates with stated error bounds, for very large fact tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.operators.reports import tag_occurrences, scoped_facts


def approx_weekly_frt_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Weekly median and 90th percentile of FRT minutes in support scope.

    ``percentile_approx`` returns observed values; its rank error is at most
    n / ``accuracy``, well inside one percent of rank for the default.
    Memory per week is bounded by the sketch, not by the week's size.
    """
    frt = F.col("frt_minutes")
    rows = scoped_facts(facts).filter(frt.isNotNull())
    q = F.percentile_approx(frt, [0.5, 0.9], accuracy)
    return (
        rows.groupBy("conversation_created_week")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "conversation_created_week",
            "n",
            F.col("_q")[0].alias("p50_frt_min"),
            F.col("_q")[1].alias("p90_frt_min"),
        )
    )


def approx_daily_conversations_touched(messages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact messages and an HLL estimate of distinct conversations per admin and send date.

    The HLL sketch (lgConfigK 14, about 0.8% standard error) is exact for
    small groups, where it keeps the coupons themselves, and merges map-side
    so no group's conversation ids are shuffled.
    """
    return messages.groupBy("admin_id", "sent_date").agg(
        F.count(F.lit(1)).alias("nb_messages_sent"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("conversation_id"), lg_k)).alias(
            "approx_conversations_touched"
        ),
    )


def approx_top_tags(facts: DataFrame, min_share: float = 0.01, max_items_tracked: int = 10_000) -> DataFrame:
    """Tags holding at least ``min_share`` of all support-scope tag occurrences.

    Counts come from Spark's ``approx_top_k`` frequent-items sketch: it
    merges map-side, keeps at most ``max_items_tracked`` items per task
    whatever the number of distinct tags, and its count error is at most
    about 3.5 / ``max_items_tracked`` of all occurrences (0.035 % by
    default).  Items are kept when their estimate reaches three quarters
    of ``min_share``: every tag at or above the share is returned, and no
    tag below half of it.  NULL names count as one item.
    """
    occurrences = tag_occurrences(facts)
    k = int(math.ceil(2 / min_share))
    summary = occurrences.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(tag_name, {k}, {max_items_tracked})").alias("_top"),
    )
    items = summary.select("_n", F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("tag_name"), F.col("_t.count").cast("bigint").alias("est_count"), "_n"
    )
    return (
        items.filter(F.col("est_count") >= F.col("_n") * F.lit(0.75 * min_share))
        .select("tag_name", "est_count")
        .orderBy(F.col("est_count").desc(), F.col("tag_name").asc_nulls_last())
    )
