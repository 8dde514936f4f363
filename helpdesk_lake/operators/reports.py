"""Dashboard reports over the conversation fact table.

Support scope means ``is_handled_by_support``; inbound means not outbound.
Shares are rounded to 1 decimal half away from zero, exactly.  Every report
aggregates the fact table once; anchors such as the latest week are taken
from the small aggregated result, or from a one-row aggregate broadcast back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpdesk_lake.config import DEFAULT_CONFIG, FRENCH_DAY_ABBREVIATIONS, FRENCH_DAY_NAMES, SupportConfig
from helpdesk_lake.functions.calendar import day_name, iso_weekday
from helpdesk_lake.functions.metrics import (
    band_label,
    band_rank,
    count_true,
    pct,
    ratio,
    raw_pct,
    round_half_away,
    seconds_median_to_minutes,
)


def scoped_facts(
    facts: DataFrame,
    support: bool = True,
    inbound: bool = False,
    rated: bool = False,
    week: dt.date | None = None,
    agent: str | None = None,
) -> DataFrame:
    """The dashboard's shared row filters over the fact table."""
    out = facts
    if support:
        out = out.filter(F.col("is_handled_by_support"))
    if inbound:
        out = out.filter(~F.col("is_outbound"))
    if rated:
        out = out.filter(F.col("has_csat"))
    if week is not None:
        out = out.filter(F.col("conversation_created_week") == F.lit(week))
    if agent is not None:
        out = out.filter(F.col("first_responder_admin_id") == F.lit(agent))
    return out


def _n() -> Column:
    return F.count(F.lit(1))


def weekly_kpi_banner(facts: DataFrame, inbound: bool = False) -> DataFrame:
    """KPI banner for the latest support week (S-1) and the week before (S-2).

    The latest week is taken over all support-scope rows; with ``inbound`` the
    figures use only inbound rows, the response share is left out and the
    median resolution is rounded to whole minutes.
    """
    scope = scoped_facts(facts)
    keep = ~F.col("is_outbound") if inbound else F.lit(True)
    week = F.col("conversation_created_week")
    weekly = scope.groupBy(week.alias("conversation_created_week")).agg(
        count_true(keep).alias("volume"),
        count_true(keep & F.col("is_replied_under_5min")).alias("_n_sla"),
        count_true(keep & F.col("is_csat_positive")).alias("_n_pos"),
        count_true(keep & F.col("has_csat")).alias("_n_rated"),
        F.median(F.when(keep, F.col("resolution_minutes"))).alias("_med_res"),
    )
    latest = F.max(week).over(Window.partitionBy())
    labeled = weekly.withColumn("_latest", latest).withColumn(
        "label",
        F.when(week == F.col("_latest"), F.lit("S-1")).when(
            week == F.date_sub(F.col("_latest"), 7), F.lit("S-2")
        ),
    )
    kept = labeled.filter(F.col("label").isNotNull() & (F.col("volume") > 0))
    cols = [
        "conversation_created_week",
        "label",
        "volume",
        pct(F.col("_n_sla"), F.col("volume")).alias("pct_under_5min"),
        pct(F.col("_n_pos"), F.col("volume")).alias("pct_csat_positive"),
    ]
    if inbound:
        cols.append(round_half_away(F.col("_med_res"), 0).alias("median_resolution_min"))
    else:
        cols.append(pct(F.col("_n_rated"), F.col("volume")).alias("pct_csat_response"))
        cols.append(round_half_away(F.col("_med_res"), 1).alias("median_resolution_min"))
    return kept.select(*cols).orderBy(week.desc())


def weekly_trend(facts: DataFrame, inbound: bool = False) -> DataFrame:
    """Per creation week in support scope: volume, SLA share, CSAT positive among rated, median FRT.

    ``inbound`` keeps inbound rows only and drops the median column.
    """
    scope = scoped_facts(facts, inbound=inbound)
    n = _n()
    aggs = [
        n.alias("volume"),
        pct(count_true(F.col("is_replied_under_5min")), n).alias("pct_under_5min"),
        pct(count_true(F.col("is_csat_positive")), count_true(F.col("has_csat"))).alias(
            "pct_csat_positive"
        ),
    ]
    if not inbound:
        aggs.append(seconds_median_to_minutes(F.median("frt_seconds")).alias("median_frt_min"))
    return scope.groupBy("conversation_created_week").agg(*aggs).orderBy("conversation_created_week")


def sla_breach_weeks(trend: DataFrame, target: float = DEFAULT_CONFIG.kpi_good) -> DataFrame:
    """Weeks of the weekly trend whose rounded SLA share falls below ``target``."""
    return trend.select(
        "conversation_created_week",
        "volume",
        "pct_under_5min",
        (F.col("pct_under_5min") < F.lit(float(target))).alias("breached"),
    ).orderBy("conversation_created_week")


def resolution_time_weekly(facts: DataFrame) -> DataFrame:
    """Per creation week in support scope: volume, closed count, median resolution minutes."""
    res = F.col("resolution_minutes")
    return (
        scoped_facts(facts)
        .groupBy("conversation_created_week")
        .agg(
            _n().alias("volume"),
            F.count(res).alias("n_closed"),
            round_half_away(F.median(res), 1).alias("median_resolution_min"),
        )
        .orderBy("conversation_created_week")
    )


def reopen_rate_weekly(facts: DataFrame, parts: DataFrame) -> DataFrame:
    """Per creation week in support scope: volume, closed, and reopened after their first close."""
    first_close = F.min(F.when(F.col("is_close"), F.col("created_at")))
    last_open = F.max(F.when(F.col("part_group") == "Open", F.col("created_at")))
    reopened = (
        parts.filter(F.col("is_close") | (F.col("part_group") == "Open"))
        .groupBy("conversation_id")
        .agg(first_close.alias("_closed"), last_open.alias("_opened"))
        .filter(F.col("_opened") > F.col("_closed"))
        .select("conversation_id", F.lit(True).alias("_reopened"))
    )
    n_closed, n_reopened = F.count("closed_at"), F.count("_reopened")
    return (
        scoped_facts(facts)
        .join(reopened, "conversation_id", "left")
        .groupBy("conversation_created_week")
        .agg(
            _n().alias("volume"),
            n_closed.alias("n_closed"),
            n_reopened.alias("n_reopened"),
            pct(n_reopened, n_closed).alias("pct_reopened"),
        )
        .orderBy("conversation_created_week")
    )


def csat_weighted_weekly(facts: DataFrame) -> DataFrame:
    """Per creation week of inbound support conversations: positive share, plain and corrected for who rates.

    Slowly answered customers rate less often, which makes the plain share look too good.
    The corrected one weighs each response band by all its conversations, rated or not;
    bands without a rating stay out, and ``pct_covered`` tells how many are in.
    """
    bands = scoped_facts(facts, inbound=True).groupBy("conversation_created_week", "frt_bucket").agg(
        _n().alias("n"), count_true(F.col("has_csat")).alias("rated"), count_true(F.col("is_csat_positive")).alias("positive")
    )
    covered = F.when(F.col("rated") > 0, F.col("n"))
    weighted = F.sum(covered * (F.col("positive") / F.nullif("rated", F.lit(0)))) * 100 / F.sum(covered)
    n, n_rated = F.sum("n"), F.sum("rated")
    return bands.groupBy("conversation_created_week").agg(
        n.alias("nb_conversations"),
        n_rated.alias("nb_rated"),
        raw_pct(F.sum("positive"), n_rated).alias("pct_csat_positive"),
        weighted.alias("weighted_pct_csat_positive"),
        raw_pct(F.coalesce(F.sum(covered), F.lit(0)), n).alias("pct_covered"),
    ).orderBy("conversation_created_week")


def kpi_cube(facts: DataFrame) -> DataFrame:
    """Support KPIs by week, first responder and tag, and by every combination of them.

    ``by_week``, ``by_agent`` and ``by_tag`` tell what a row is split by; the other
    dimensions are NULL in it.  Split by tag, a conversation counts under each of its
    tags, or under NULL if it has none.
    """
    tags = F.array_distinct(F.filter("tag_names", lambda t: t.isNotNull()))
    tags = F.when(F.size(tags) > 0, tags).otherwise(F.array(F.lit(None).cast("string")))
    views = F.concat(
        F.array(F.struct(F.lit(False).alias("by_tag"), F.lit(None).cast("string").alias("tag_name"))),
        F.transform(tags, lambda t: F.struct(F.lit(True).alias("by_tag"), t.alias("tag_name"))),
    )
    measures = ("is_replied_under_5min", "is_csat_positive", "has_csat", "frt_seconds", "resolution_minutes")
    rows = scoped_facts(facts).select(
        "conversation_created_week", F.col("first_responder_admin_id").alias("admin_id"), *measures, F.inline(views)
    )
    week, agent, tag = F.col("conversation_created_week"), F.col("admin_id"), [F.col("by_tag"), F.col("tag_name")]
    n, rated = _n(), count_true(F.col("has_csat"))
    figures = rows.groupingSets([[week, agent, *tag], [week, *tag], [agent, *tag], tag], week, agent, *tag).agg(
        (F.grouping(week) == 0).alias("by_week"),
        (F.grouping(agent) == 0).alias("by_agent"),
        n.alias("volume"),
        pct(count_true(F.col("is_replied_under_5min")), n).alias("pct_under_5min"),
        pct(count_true(F.col("is_csat_positive")), rated).alias("pct_csat_positive"),
        pct(rated, n).alias("pct_csat_response"),
        seconds_median_to_minutes(F.median("frt_seconds")).alias("median_frt_min"),
        round_half_away(F.median("resolution_minutes"), 1).alias("median_resolution_min"),
    )
    return figures.select(
        "by_week", "by_agent", "by_tag", "conversation_created_week", "admin_id", "tag_name", "volume",
        "pct_under_5min", "pct_csat_positive", "pct_csat_response", "median_frt_min", "median_resolution_min",
    )


def order_by_frt_band(df: DataFrame, cfg: SupportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sort rows by band, fastest first, then no reply, then outbound, adding the display label."""
    return df.withColumn("label", band_label(F.col("frt_bucket"), cfg)).orderBy(band_rank(F.col("frt_bucket"), cfg))


def frt_distribution(facts: DataFrame, cfg: SupportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Support-scope conversations per FRT band with their share, in band order with labels.

    The total is a window sum over at most eight aggregated rows.
    """
    per_band = scoped_facts(facts).groupBy("frt_bucket").agg(_n().alias("nb_conversations"))
    total = F.sum("nb_conversations").over(Window.partitionBy())
    return per_band.select(
        "frt_bucket",
        band_label(F.col("frt_bucket"), cfg).alias("label"),
        "nb_conversations",
        pct(F.col("nb_conversations"), total).alias("pct"),
    ).orderBy(band_rank(F.col("frt_bucket"), cfg))


def frt_distribution_weekly(facts: DataFrame, cfg: SupportConfig = DEFAULT_CONFIG) -> DataFrame:
    """FRT band distribution per creation week in support scope."""
    per = scoped_facts(facts).groupBy("conversation_created_week", "frt_bucket").agg(
        _n().alias("nb_conversations")
    )
    total = F.sum("nb_conversations").over(Window.partitionBy("conversation_created_week"))
    return per.select(
        "conversation_created_week",
        "frt_bucket",
        "nb_conversations",
        pct(F.col("nb_conversations"), total).alias("pct"),
    ).orderBy("conversation_created_week", band_rank(F.col("frt_bucket"), cfg))


def _heatmap(rows: DataFrame) -> DataFrame:
    ts = F.col("conversation_created_at")
    return (
        rows.groupBy(
            iso_weekday(ts).alias("day_iso"),
            day_name(ts).alias("day_name"),
            F.hour(ts).cast("int").alias("hour"),
        )
        .agg(_n().alias("nb_conversations"))
        .orderBy("day_iso", "hour")
    )


def activity_heatmap(facts: DataFrame, last_days: int | None = DEFAULT_CONFIG.heatmap_days) -> DataFrame:
    """Support conversations opened per ISO weekday and UTC hour.

    With ``last_days`` only rows at or after the latest creation time in scope
    minus that many days are counted; the anchor is a one-row aggregate
    broadcast back onto the facts.
    """
    scope = scoped_facts(facts)
    if last_days is None:
        return _heatmap(scope)
    anchor = scope.agg(F.max("conversation_created_at").alias("_latest"))
    cutoff = F.col("_latest") - F.make_dt_interval(F.lit(last_days))
    recent = scope.join(F.broadcast(anchor), F.col("conversation_created_at") >= cutoff)
    return _heatmap(recent)


def heatmap_matrix(heatmap: DataFrame, labels: Sequence[str] = FRENCH_DAY_ABBREVIATIONS) -> DataFrame:
    """Seven weekday rows by 24 hour columns ``h0``..``h23``, zero-filled."""
    spark: SparkSession = heatmap.sparkSession
    days = spark.range(1, 8).select(
        F.col("id").cast("int").alias("day_iso"),
    ).withColumn("day_label", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("day_iso")))
    cells = heatmap.groupBy("day_iso").pivot("hour", list(range(24))).agg(F.sum("nb_conversations"))
    j = days.join(cells, "day_iso", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "day_iso",
        "day_label",
        *[F.coalesce(F.col(str(h)).cast("bigint"), zero).alias(f"h{h}") for h in range(24)],
    ).orderBy("day_iso")


def peak_load_slot(facts: DataFrame, hours: int = 6) -> DataFrame:
    """Busiest ISO weekday and ``hours``-hour slot by support conversations opened.

    Ties go to the smaller weekday, then the earlier slot.  No row on empty input.
    """
    ts = F.col("conversation_created_at")
    per = scoped_facts(facts).groupBy(
        iso_weekday(ts).alias("day_iso"),
        day_name(ts).alias("day_name"),
        (F.floor(F.hour(ts) / hours) * hours).cast("int").alias("slot_start_hour"),
    ).agg(_n().alias("nb_conversations"))
    top = per.orderBy(F.col("nb_conversations").desc(), "day_iso", "slot_start_hour").limit(1)
    return top.select("day_iso", "day_name", "slot_start_hour", "nb_conversations")


def tag_occurrences(facts: DataFrame, *extra: str) -> DataFrame:
    """One row per tag-list element of support-scope conversations (repeats and NULL names kept)."""
    scope = scoped_facts(facts).filter(F.col("tag_names").isNotNull())
    return scope.select(*extra, F.explode("tag_names").alias("tag_name"))


def tag_counts(facts: DataFrame) -> DataFrame:
    """Occurrences of every exact tag name on support-scope conversations."""
    return tag_occurrences(facts).groupBy("tag_name").agg(_n().alias("nb_conversations"))


def top_tags(facts: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequent tag names, ties by name ascending with NULL last."""
    return (
        tag_counts(facts)
        .orderBy(F.col("nb_conversations").desc(), F.col("tag_name").asc_nulls_last())
        .limit(k)
    )


def tag_share(facts: DataFrame, tag: str = "billing") -> DataFrame:
    """Occurrences of one exact tag and their share of all support-scope conversations."""
    hits = F.when(
        F.col("tag_names").isNotNull(),
        F.size(F.filter("tag_names", lambda x: x == F.lit(tag))),
    ).otherwise(F.lit(0))
    agg = scoped_facts(facts).agg(
        F.coalesce(F.sum(hits), F.lit(0)).cast("bigint").alias("n_conv_tagged"),
        _n().alias("total_support"),
    )
    return agg.select(
        F.lit(tag).alias("tag"),
        "n_conv_tagged",
        "total_support",
        pct(F.col("n_conv_tagged"), F.col("total_support")).alias("pct_of_total"),
    )


def tag_weekly_volume(facts: DataFrame) -> DataFrame:
    """Tag occurrences per creation week on support conversations, all tags."""
    return (
        tag_occurrences(facts, "conversation_created_week")
        .groupBy("conversation_created_week", "tag_name")
        .agg(_n().alias("nb_conversations"))
    )


def tag_csat(facts: DataFrame, cfg: SupportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tag: occurrences, rated occurrences, mean rating (2 decimals), share positive."""
    occ = tag_occurrences(facts, "csat_rating", "has_csat")
    rated = F.col("has_csat")
    n_csat = count_true(rated)
    return occ.groupBy("tag_name").agg(
        _n().alias("nb_conversations"),
        n_csat.alias("n_csat"),
        ratio(F.sum(F.when(rated, F.col("csat_rating"))), n_csat, 2).alias("avg_csat"),
        pct(count_true(rated & (F.col("csat_rating") >= cfg.csat_positive_min)), n_csat).alias(
            "pct_csat_positive"
        ),
    )


def weekday_performance(facts: DataFrame, labels: Sequence[str] = FRENCH_DAY_NAMES) -> DataFrame:
    """Inbound support conversations per ISO weekday of creation, with day labels."""
    n = _n()
    per = scoped_facts(facts, inbound=True).groupBy(
        iso_weekday(F.col("conversation_created_at")).alias("dow")
    ).agg(
        n.alias("volume"),
        pct(count_true(F.col("is_replied_under_5min")), n).alias("pct_under_5min"),
        pct(count_true(F.col("is_csat_positive")), n).alias("pct_csat_positive"),
    )
    return per.select(
        "dow",
        F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("dow")).alias("jour"),
        "volume",
        "pct_under_5min",
        "pct_csat_positive",
    ).orderBy("dow")


def csat_response_rate(facts: DataFrame) -> DataFrame:
    """Inbound support conversations: total, rated and share rated."""
    agg = scoped_facts(facts, inbound=True).agg(
        _n().alias("total"), count_true(F.col("has_csat")).alias("n_rated")
    )
    return agg.select("total", "n_rated", pct(F.col("n_rated"), F.col("total")).alias("pct_rated"))


def csat_response_by_frt_band(facts: DataFrame, cfg: SupportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rating response rate of inbound support conversations per FRT band."""
    per = scoped_facts(facts, inbound=True).groupBy("frt_bucket").agg(
        _n().alias("total"), count_true(F.col("has_csat")).alias("n_rated")
    )
    return per.select(
        "frt_bucket", "total", "n_rated", pct(F.col("n_rated"), F.col("total")).alias("pct_rated")
    ).orderBy(band_rank(F.col("frt_bucket"), cfg))


def csat_by_frt_band(facts: DataFrame, cfg: SupportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rated inbound support conversations per FRT band: count, mean, positive/negative/neutral shares.

    The neutral share is 100 minus the two rounded shares.
    """
    rating = F.col("csat_rating")
    n = _n()
    per = scoped_facts(facts, inbound=True, rated=True).groupBy("frt_bucket").agg(
        n.alias("n_csat"),
        ratio(F.sum(rating), F.count(rating), 2).alias("avg_csat"),
        pct(count_true(rating >= cfg.csat_positive_min), n).alias("pct_positive"),
        pct(count_true(rating <= cfg.csat_negative_max), n).alias("pct_negative"),
    )
    neutral = F.round(F.lit(100.0) - F.col("pct_positive") - F.col("pct_negative"), 1)
    return per.select(
        "frt_bucket", "n_csat", "avg_csat", "pct_positive", "pct_negative", neutral.alias("pct_neutral")
    ).orderBy(band_rank(F.col("frt_bucket"), cfg))


def frt_csat_correlation(facts: DataFrame) -> DataFrame:
    """Pearson correlation of FRT minutes and rating on rated inbound support conversations.

    NULL with fewer than two complete pairs or a constant column; ``n``
    counts every row in scope, including those the correlation skips.
    """
    y, x = F.col("csat_rating").cast("double"), F.col("frt_minutes")
    agg = scoped_facts(facts, inbound=True, rated=True).agg(
        F.regr_count(y, x).alias("_pairs"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        _n().alias("n"),
    )
    ok = (F.col("_pairs") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    corr = F.when(ok, F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    return agg.select(F.round(corr, 3).alias("pearson_corr"), "n")


def worst_rated_conversations(facts: DataFrame, rating: int = 1, k: int = 5) -> DataFrame:
    """The ``k`` newest conversations with the given rating, in any scope."""
    return (
        facts.filter(F.col("csat_rating") == rating)
        .orderBy(F.col("conversation_created_at").desc(), F.col("conversation_id").desc())
        .limit(k)
        .select(
            "conversation_id", "conversation_created_at", "csat_rating", "csat_remark",
            "nb_admin_messages", "frt_minutes", "tag_names",
        )
    )


def headline_kpis(facts: DataFrame) -> DataFrame:
    """One row: conversations, rated count and share overall; median FRT and SLA share in support scope."""
    support = F.col("is_handled_by_support")
    agg = facts.agg(
        _n().alias("nb_conversations"),
        count_true(F.col("has_csat")).alias("nb_rated"),
        F.median(F.when(support, F.col("frt_seconds"))).alias("_med"),
        count_true(support).alias("_n_support"),
        count_true(support & F.col("is_replied_under_5min")).alias("_n_sla"),
    )
    return agg.select(
        "nb_conversations",
        "nb_rated",
        pct(F.col("nb_rated"), F.col("nb_conversations")).alias("pct_rated"),
        seconds_median_to_minutes(F.col("_med")).alias("median_frt_min"),
        pct(F.col("_n_sla"), F.col("_n_support")).alias("pct_under_5min"),
    )


def csat_remarks_feed(facts: DataFrame) -> DataFrame:
    """Rated support conversations with a written remark, newest rating first."""
    remark = F.col("csat_remark")
    return (
        scoped_facts(facts, rated=True)
        .filter(remark.isNotNull() & remark.rlike(r"(?U)\S"))
        .select(
            "conversation_id", "csat_created_at", "csat_rating", "csat_remark",
            "is_csat_negative", "first_responder_admin_id", "tag_names",
        )
        .orderBy(F.col("csat_created_at").desc_nulls_last(), F.col("conversation_id").asc())
    )
