"""Report semantics on small hand-built fact rows."""

import datetime as dt

from pyspark.sql import functions as F

from helpdesk_lake.operators import approx, reports
from helpdesk_lake.plans.models import SupportModels
from tests.builders import conversation, frames, part, ts

W1 = "2025-10-06"  # Monday
W2 = "2025-10-13"  # the next Monday


def _support_conv(i, day, clock="09:00:00.000", reply_after=None, **kw):
    """A conversation assigned to the team (admin 100), optionally answered after some seconds."""
    conv = conversation(i, ts(day, clock), **kw)
    parts = [part(i * 10, i, ts(day, clock), group="Assignment", author_type="bot", author_id="8800001",
                  assigned="100")]
    if reply_after is not None:
        base = dt.datetime.fromisoformat(f"{day} {clock}")
        at = (base + dt.timedelta(seconds=reply_after)).strftime("%Y-%m-%d %H:%M:%S.000")
        parts.append(part(i * 10 + 1, i, f"{at} Z", author_id="100"))
    return conv, parts


def _facts(spark, specs):
    convs, parts = [], []
    for spec in specs:
        c, p = _support_conv(*spec[:2], **spec[2]) if len(spec) > 2 else _support_conv(*spec)
        convs.append(c)
        parts.extend(p)
    c, p, a = frames(spark, convs, parts)
    return SupportModels(c, p, a).facts


def test_banner_and_trend_use_different_denominators(spark):
    facts = _facts(spark, [
        (1, W2, dict(rating=5, reply_after=30)),
        (2, W2, dict(rating=4, reply_after=400)),
        (3, W2, dict(rating=1)),
        (4, W2, dict()),
        (5, W1, dict(reply_after=10)),
    ])
    banner = reports.weekly_kpi_banner(facts).collect()
    assert [(r.label, r.volume) for r in banner] == [("S-1", 4), ("S-2", 1)]
    assert banner[0].pct_csat_positive == 50.0 and banner[0].pct_csat_response == 75.0
    assert banner[0].pct_under_5min == 25.0
    trend = {r.conversation_created_week: r for r in reports.weekly_trend(facts).collect()}
    assert trend[dt.date(2025, 10, 13)].pct_csat_positive == 66.7
    assert trend[dt.date(2025, 10, 6)].pct_csat_positive is None
    assert trend[dt.date(2025, 10, 13)].median_frt_min == 3.6  # median of 30 s and 400 s is 215 s


def test_inbound_banner_keeps_anchor_week_from_all_rows(spark):
    facts = _facts(spark, [(1, W1, dict(reply_after=10)), (2, W2, dict())]).withColumn(
        "is_outbound", F.col("conversation_id") == 2
    )
    rows = reports.weekly_kpi_banner(facts, inbound=True).collect()
    assert [(r.label, r.volume) for r in rows] == [("S-2", 1)]
    assert "pct_csat_response" not in rows[0].asDict()


def test_tag_occurrences_and_share(spark):
    facts = _facts(spark, [(1, W1, dict(tags=["a", "a"])), (2, W1, dict(tags=[])), (3, W1, dict())])
    assert [tuple(r) for r in reports.top_tags(facts).collect()] == [("a", 2)]
    share = reports.tag_share(facts, "a").first()
    assert (share.n_conv_tagged, share.total_support, share.pct_of_total) == (2, 3, 66.7)
    weekly = reports.tag_weekly_volume(facts).collect()
    assert [(r.tag_name, r.nb_conversations) for r in weekly] == [("a", 2)]


def test_top_tags_ties_by_name_with_null_last(spark):
    facts = _facts(spark, [(1, W1, dict(tags=["b", "a", None])), (2, W1, dict(tags=["c"]))])
    facts = facts.withColumn(
        "tag_names", F.when(F.col("conversation_id") == 1, F.array(F.lit("b"), F.lit("a"), F.lit(None).cast("string")))
        .otherwise(F.col("tag_names"))
    )
    assert [r.tag_name for r in reports.top_tags(facts, k=10).collect()] == ["a", "b", "c", None]
    assert [r.tag_name for r in reports.top_tags(facts, k=2).collect()] == ["a", "b"]


def test_frt_distribution_order_labels_and_total(spark):
    facts = _facts(spark, [(1, W1, dict(reply_after=10)), (2, W1, dict(reply_after=100)), (3, W1, dict())])
    rows = reports.frt_distribution(facts).collect()
    assert [r.frt_bucket for r in rows] == ["under_1_min", "under_5_min", "no_admin_reply"]
    assert [r.label for r in rows] == ["<1min", "1-5min", "sans rép."]
    assert sum(r.nb_conversations for r in rows) == 3 and rows[0].pct == 33.3


def test_heatmap_matrix_always_has_seven_weekdays(spark):
    facts = _facts(spark, [(1, W1, dict()), (2, W1, dict(clock="13:15:00.000"))])
    m = reports.heatmap_matrix(reports.activity_heatmap(facts, last_days=None)).collect()
    assert [r.day_iso for r in m] == [1, 2, 3, 4, 5, 6, 7]
    assert [r.day_label for r in m][:2] == ["Lun", "Mar"]
    assert m[0].h9 == 1 and m[0].h13 == 1 and sum(sum(r[2:]) for r in m) == 2


def test_last_28_days_cut_off(spark):
    facts = _facts(spark, [(1, "2025-09-01", dict()), (2, "2025-09-29", dict(clock="09:00:00.000")),
                           (3, "2025-09-29", dict(clock="09:00:00.001"))])
    recent = reports.activity_heatmap(facts).collect()
    assert sum(r.nb_conversations for r in recent) == 2  # 2025-09-01 09:00 is exactly 28 days before M minus 1 ms


def test_csat_by_band_neutral_share(spark):
    facts = _facts(spark, [(1, W1, dict(rating=5, reply_after=10)), (2, W1, dict(rating=3, reply_after=10)),
                           (3, W1, dict(rating=1, reply_after=10))])
    r = reports.csat_by_frt_band(facts).first()
    assert (r.n_csat, r.avg_csat, r.pct_positive, r.pct_negative, r.pct_neutral) == (3, 3.0, 33.3, 33.3, 33.4)


def test_correlation_is_null_for_a_constant_column(spark):
    facts = _facts(spark, [(1, W1, dict(rating=5, reply_after=10)), (2, W1, dict(rating=5, reply_after=100)),
                           (3, W1, dict(rating=4))])
    r = reports.frt_csat_correlation(facts).first()
    assert r.pearson_corr is None and r.n == 3
    facts2 = _facts(spark, [(1, W1, dict(rating=5, reply_after=10)), (2, W1, dict(rating=1, reply_after=1000))])
    assert reports.frt_csat_correlation(facts2).first().pearson_corr == -1.0


def test_weekday_labels_and_peak_slot(spark):
    facts = _facts(spark, [(1, W1, dict(clock="07:00:00.000")), (2, W1, dict(clock="11:00:00.000")),
                           (3, "2025-10-07", dict(clock="13:00:00.000"))])
    days = reports.weekday_performance(facts).collect()
    assert [(r.dow, r.jour, r.volume) for r in days] == [(1, "Lundi", 2), (2, "Mardi", 1)]
    peak = reports.peak_load_slot(facts).first()
    assert (peak.day_iso, peak.day_name, peak.slot_start_hour, peak.nb_conversations) == (1, "Monday", 6, 2)


def test_worst_rated_are_newest_first_in_any_scope(spark):
    convs = [conversation(i, ts(W1, f"0{i}:00:00.000"), rating=1) for i in range(1, 8)]
    c, p, a = frames(spark, convs, [])
    facts = SupportModels(c, p, a).facts
    rows = reports.worst_rated_conversations(facts).collect()
    assert [r.conversation_id for r in rows] == [7, 6, 5, 4, 3]


def test_remarks_feed_skips_blank_remarks(spark):
    facts = _facts(spark, [(1, W1, dict(rating=2, remark=" \n ")), (2, W1, dict(rating=4, remark="")),
                           (3, W1, dict(rating=1, remark=' "Trop lent"\n'))])
    rows = reports.csat_remarks_feed(facts).collect()
    assert [(r.conversation_id, r.csat_remark) for r in rows] == [(3, ' "Trop lent"\n')]


def test_approx_top_tags_bounds_against_exact_counts(spark, data_root):
    import os

    from helpdesk_lake.plans.models import SupportModels as Models

    facts = Models.from_root(spark, os.path.join(data_root, "sf0.01")).facts
    exact = {r.tag_name: r.nb_conversations for r in reports.tag_counts(facts).collect()}
    n = sum(exact.values())
    got = {r.tag_name: r.est_count for r in approx.approx_top_tags(facts).collect()}
    for tag, count in exact.items():
        if count >= 0.01 * n:
            assert tag in got
        if count < 0.005 * n:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.005 * n


def test_one_row_reports_on_empty_input(spark):
    c, p, a = frames(spark, [], [])
    facts = SupportModels(c, p, a).facts
    assert tuple(reports.headline_kpis(facts).first()) == (0, 0, None, None, None)
    assert tuple(reports.csat_response_rate(facts).first()) == (0, 0, None)
    assert tuple(reports.tag_share(facts).first()) == ("billing", 0, 0, None)
    assert tuple(reports.frt_csat_correlation(facts).first()) == (None, 0)
    assert reports.peak_load_slot(facts).count() == 0
    assert reports.frt_distribution(facts).count() == 0
    assert approx.approx_top_tags(facts).count() == 0
    m = reports.heatmap_matrix(reports.activity_heatmap(facts, last_days=None)).collect()
    assert len(m) == 7 and all(sum(r[2:]) == 0 for r in m)


def test_empty_grid_when_as_of_precedes_start(spark):
    c, p, a = frames(spark, [], [])
    m = SupportModels(c, p, a, grid_start=dt.date(2025, 10, 5), as_of=dt.date(2025, 10, 1))
    assert m.spine.count() == 0


def test_order_by_frt_band_and_literal_roster(spark):
    from helpdesk_lake.sources.exports import agent_roster

    bands = ["outbound", "over_1_day", "under_1_min", "no_admin_reply", "under_5_min"]
    df = spark.createDataFrame([(b,) for b in bands], "frt_bucket string")
    rows = reports.order_by_frt_band(df).collect()
    assert [r.frt_bucket for r in rows] == ["under_1_min", "under_5_min", "over_1_day", "no_admin_reply", "outbound"]
    assert [r.label for r in rows][0] == "<1min"
    # A made-up two-person roster.
    roster_df = agent_roster(spark, [("1", "Ana", "Support", True), ("2", "Bo", "Sales", False)])
    assert roster_df.schema.fieldNames() == ["admin_id", "first_name", "team", "is_active"]
    assert roster_df.count() == 2
