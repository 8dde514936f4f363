"""Restated reports, quarantined export rows and the published dashboard."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpdesk_lake.operators import quarantine, reports, restatement
from helpdesk_lake.operators.quality import QualityGateError
from helpdesk_lake.plans import jobs, publish
from helpdesk_lake.plans.models import SupportModels
from tests.builders import conversation, frames, part, ts

ONE_VALUE = ['{"a":1}', " [1, 2]\n", "null", "0", '"text"', '{"a":1,"a":2}', '{"a":"}"}', "[[1],[2]]", "{}"]
NOT_ONE_VALUE = [
    "", "  ", "{'a':1}", "[1,2", '{"a":1} x', "1,2", "1],[2", '1} {"a":2', '1,"k":2', '"x"]', "NaN", "{a:1}", "[1,]", "tru", '"a\nb"', "01",
]


def test_one_json_value(spark):
    texts = spark.createDataFrame([(x,) for x in [*ONE_VALUE, *NOT_ONE_VALUE, None]], "x string")
    found = {r.x: r.ok for r in texts.select("x", quarantine.is_one_json_value(F.col("x")).alias("ok")).collect()}
    assert found == {**dict.fromkeys(ONE_VALUE, True), **dict.fromkeys(NOT_ONE_VALUE, False), None: None}


def test_every_row_is_clean_or_quarantined(spark, scratch):
    good = conversation(1, ts("2025-10-06", "09:00:00.000"), waiting="n/a")
    # Made up: text cut short by a broken export.
    broken = conversation(2, "yesterday", raw_rating='{"rating": 4')
    parts = [
        part(1, 1, ts("2025-10-06", "09:00:00.000"), assigned="100"),
        part(None, 1, ts("2025-10-06", "09:00:00.000")),
        part(3, 1, ts("2025-10-06", "09:00:00.000"), conv_created="?"),
        part(3, 1, ts("2025-10-06", "09:00:00.000"), conv_created="?"),
    ]
    m = SupportModels(*frames(spark, [good, broken, good], parts))
    found = publish.quarantine_bad_exports(m.raw_conversations, m.raw_parts, scratch).collect()
    assert sorted((r.export_name, str(r.id), r.reasons) for r in found) == [
        ("conversation_exports", "2", ["bad_time", "bad_json"]),
        ("conversation_part_exports", "3", ["bad_time"]),
        ("conversation_part_exports", "3", ["bad_time"]),
        ("conversation_part_exports", "None", ["null_id"]),
    ]
    m.admins.write.parquet(f"{scratch}/clean/admins.parquet")
    clean = SupportModels.from_root(spark, f"{scratch}/clean")
    assert sorted(clean.raw_conversations.collect()) == sorted([good, good])
    assert [r.part_id for r in clean.staged_parts.collect()] == [1]
    assert clean.facts.count() == 1


def test_reported_figures_equal_a_run_on_what_was_loaded(spark, data_root):
    m = SupportModels.from_root(spark, f"{data_root}/sf0.001")
    m = m.with_tables(facts=m.facts.cache())
    reported = restatement.facts_as_reported(m.raw_conversations, m.raw_parts, m.support)
    rows = {r[0]: r for r in restatement.report_restatement(reported, m.facts).collect()}
    final = {r[0]: tuple(r)[1:] for r in reports.weekly_trend(m.facts).collect()}
    assert {w: tuple(r)[2::2] for w, r in rows.items() if r.final_volume} == final
    for week in sorted(rows)[1::4]:
        loaded = F.col("_sdc_batched_at") < F.lit(dt.datetime.combine(week + dt.timedelta(days=8), dt.time()))
        then = SupportModels(m.raw_conversations.filter(loaded), m.raw_parts.filter(loaded), m.admins)
        want = reports.weekly_trend(then.facts).filter(F.col("conversation_created_week") == F.lit(week)).collect()
        assert tuple(rows[week])[1::2] == (tuple(want[0])[1:] if want else (0, None, None, None))


def test_late_rows_change_only_final_figures(spark):
    monday = dt.date(2025, 10, 6)
    first, late = dt.datetime(2025, 10, 13, 23, 59), dt.datetime(2025, 10, 14)
    created = ts("2025-10-06", "09:00:00.000")
    conversations = [
        conversation(1, created)[:-1] + (first,),
        conversation(1, created, updated=ts("2025-10-14", "00:00:00.000"), seq=2, rating=5)[:-1] + (late,),
        conversation(2, created)[:-1] + (late,),
    ]
    parts = [
        part(n, cid, created, group="Assignment", author_type="bot", assigned="100")[:-1] + (first,) for n, cid in ((1, 1), (2, 2))
    ] + [part(3, 1, ts("2025-10-06", "09:01:00.000"))[:-1] + (late,)]
    m = SupportModels(*frames(spark, conversations, parts))
    reported = restatement.facts_as_reported(m.raw_conversations, m.raw_parts, m.support)
    assert [tuple(r) for r in restatement.report_restatement(reported, m.facts).collect()] == [
        (monday, 1, 2, 0.0, 50.0, None, 100.0, None, 1.0)
    ]


def stored_rows(spark, root, name):
    return sorted(map(str, spark.read.parquet(f"{root}/{name}").collect()))


def test_published_views_survive_a_failing_run(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    numbers = jobs.publish_dashboard(spark, data, root=scratch).collect()
    assert len({(r.view_name, r.item, r.metric) for r in numbers}) == len(numbers)
    assert {r.view_name for r in numbers} == set(publish.VIEW_KEYS)
    other_session = spark.newSession()
    before = {name: stored_rows(other_session, scratch, f"dashboard/{name}") for name in publish.VIEW_KEYS}
    trend = other_session.read.parquet(f"{scratch}/dashboard/weekly_trend")
    volumes = {r.item: r.value for r in numbers if (r.view_name, r.metric) == ("weekly_trend", "volume")}
    assert volumes == {str(r.conversation_created_week): r.volume for r in trend.collect()}

    conversations, parts, admins = frames(spark, [conversation(1, ts("2025-10-06", "09:00:00.000"))])
    with pytest.raises(QualityGateError):
        publish.publish_dashboard(conversations, parts, admins, scratch, strict=True)
    assert spark.read.parquet(f"{scratch}/marts/fct_conversations").count() == 1
    assert before == {name: stored_rows(spark, scratch, f"dashboard/{name}") for name in publish.VIEW_KEYS}
    again = jobs.publish_dashboard(spark, data, root=scratch).collect()
    assert sorted(map(str, again)) == sorted(map(str, numbers))


def test_remarks_of_unicode_white_space_are_left_out(spark):
    made_up = json.dumps({"rating": 4, "remark": " 　"})
    rows = [conversation(1, ts("2025-10-06", "09:00:00.000"), raw_rating=made_up), conversation(2, ts("2025-10-06", "09:00:00.000"), rating=4, remark=" ok ")]
    parts = [part(n, n, ts("2025-10-06", "09:00:00.000"), group="Assignment", assigned="100") for n in (1, 2)]
    assert [r.conversation_id for r in reports.csat_remarks_feed(SupportModels(*frames(spark, rows, parts)).facts).collect()] == [2]
