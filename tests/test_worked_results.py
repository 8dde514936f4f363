"""Reports and audits on one small hand-worked export: three support conversations in two weeks."""

import datetime as dt

import pytest

from helpdesk_lake.operators import audit, quality, reports
from helpdesk_lake.plans.models import SupportModels
from tests.builders import conversation, frames, part, ts

A, B = "2025-10-06", "2025-10-13"  # two Mondays
WEEK_A, WEEK_B = dt.date(2025, 10, 6), dt.date(2025, 10, 13)
ROBOT = dict(group="Assignment", author_type="bot", author_id="8800001")


@pytest.fixture(scope="module")
def raw(spark):
    conversations = [
        conversation(1, ts(A, "09:00:00.000"), rating=5, tags=["billing", "bug"], teammate="100"),
        conversation(2, ts(A, "10:00:00.000"), rating=2, tags=["billing"], teammate="777"),
        conversation(3, ts(B, "09:00:00.000"), tags=["bug"], waiting="n/a"),
        conversation(3, ts(B, "09:00:00.000"), updated=ts(B, "08:00:00.000"), tags=["old"]),
        conversation(None, ts(B, "09:00:00.000")),
    ]
    repeated = part(11, 1, ts(A, "09:01:00.000"), author_id="100")
    parts = [
        part(10, 1, ts(A, "09:00:00.000"), assigned="100", **ROBOT),
        repeated,
        repeated,
        part(12, 1, ts(A, "09:30:00.000"), group="Close", author_id="100"),
        part(20, 2, ts(A, "10:00:00.000"), assigned="101", **ROBOT),
        part(21, 2, ts(A, "10:20:00.000"), author_id="101"),
        part(22, 2, ts(A, "11:00:00.000"), group="Close", author_id="101"),
        part(30, 3, ts(B, "09:00:00.000"), assigned="100", **ROBOT),
        part(31, 3, ts(B, "09:04:00.000"), author_id="100", notified="junk"),
        part(32, 3, ts(B, "09:05:00.000"), author_id="101"),
        # An unknown conversation, and an event without one.
        part(40, 99, ts(B, "09:05:00.000"), author_id="777"),
        part(41, 99, ts(B, "09:06:00.000"), author_type="user", author_id="u1"),
        part(42, None, ts(B, "09:06:00.000")),
    ]
    return frames(spark, conversations, parts)


@pytest.fixture(scope="module")
def models(raw):
    return SupportModels(*raw)


@pytest.fixture(scope="module")
def facts(models):
    return models.facts.cache()


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_counts_of_exports(raw):
    conversations, parts, _ = raw
    assert rows(quality.table_row_counts({"c": conversations, "p": parts})) == [("c", 5), ("p", 13)]
    assert rows(audit.export_version_audit(conversations, parts)) == [
        ("conversation_exports", 5, 1, 0, 3, 1),
        ("conversation_part_exports", 13, 0, 1, 12, 1),
    ]
    assert rows(audit.lenient_parse_failures(conversations, parts)) == [
        ("csat_created_at", 2, 0), ("notified_at", 1, 1), ("snoozed_until", 0, 0), ("waiting_since", 1, 1),
    ]


def test_references_to_missing_rows(raw, models):
    seen = dt.datetime(2025, 10, 13, 9, 5)
    assert rows(audit.unknown_admin_ids(models.staged_conversations, models.staged_parts, raw[2])) == [("777", 1, 0, 2, seen, seen)]
    assert rows(audit.orphan_parts_check(models.staged_conversations, models.staged_parts)) == [(2, 1, 1, 1)]
    assert rows(audit.orphan_parts_check(models.staged_conversations, models.staged_parts.limit(0))) == [(0, 0, 0, 0)]


def test_weekly_reports(facts):
    assert rows(reports.frt_distribution_weekly(facts)) == [
        (WEEK_B, "under_5_min", 1, 100.0), (WEEK_A, "under_30_min", 1, 50.0), (WEEK_A, "under_5_min", 1, 50.0),
    ]
    assert rows(reports.sla_breach_weeks(reports.weekly_trend(facts))) == [(WEEK_B, 1, 100.0, False), (WEEK_A, 2, 50.0, True)]
    assert rows(reports.resolution_time_weekly(facts)) == [(WEEK_B, 1, 0, None), (WEEK_A, 2, 2, 45.0)]
    assert rows(reports.weekly_trend(facts, inbound=True)) == [(WEEK_B, 1, 100.0, None), (WEEK_A, 2, 50.0, 50.0)]


def test_reopened_conversations(raw, models, facts):
    # Two reopenings of conversation 1 count once; conversation 2 was opened before it was closed.
    more = [
        part(13, 1, ts(A, "09:40:00.000"), group="Open"),
        part(14, 1, ts(B, "09:40:00.000"), group="Open"),
        part(23, 2, ts(A, "10:30:00.000"), group="Open"),
    ]
    spark = raw[1].sparkSession
    staged = SupportModels(raw[0], raw[1].unionAll(spark.createDataFrame(more, raw[1].schema)), raw[2]).staged_parts
    assert rows(reports.reopen_rate_weekly(facts, staged)) == [(WEEK_B, 1, 0, 0, None), (WEEK_A, 2, 2, 1, 50.0)]


def test_satisfaction_reports(facts):
    assert rows(reports.tag_csat(facts)) == [("billing", 2, 2, 3.5, 50.0), ("bug", 2, 1, 5.0, 100.0)]
    assert rows(reports.csat_response_rate(facts)) == [(3, 2, 66.7)]
    assert rows(reports.csat_response_by_frt_band(facts)) == [("under_30_min", 1, 1, 100.0), ("under_5_min", 2, 1, 50.0)]
    assert rows(reports.headline_kpis(facts)) == [(3, 2, 66.7, 4.0, 66.7)]


def test_week_and_agent_filters(facts):
    ids = lambda **scope: [row.conversation_id for row in reports.scoped_facts(facts, **scope).orderBy("conversation_id").collect()]
    assert ids(week=WEEK_A) == [1, 2] and ids(agent="100") == [1, 3] and ids(week=WEEK_A, agent="100") == [1]
