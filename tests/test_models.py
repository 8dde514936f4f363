"""Hand-worked cases for staging, the conversation models and the agent grid."""

import datetime as dt

from helpdesk_lake.operators import roster
from helpdesk_lake.plans.models import SupportModels
from tests.builders import conversation, frames, part, ts

D = "2025-10-06"  # a Monday


def _models(spark, convs, parts, **kw):
    c, p, a = frames(spark, convs, parts)
    return SupportModels(c, p, a, **kw)


def test_latest_version_wins_by_text_then_sequence(spark):
    convs = [
        conversation(1, ts(D, "09:00:00.000"), ts(D, "10:00:00.000"), seq=9, state="open"),
        conversation(1, ts(D, "09:00:00.000"), ts(D, "11:00:00.000"), seq=1, state="snoozed"),
        conversation(1, ts(D, "09:00:00.000"), ts(D, "11:00:00.000"), seq=2, state="closed"),
        conversation(1, ts(D, "09:00:00.000"), ts(D, "11:00:00.000"), seq=2, state="closed"),
    ]
    rows = _models(spark, convs, []).staged_conversations.collect()
    assert [(r.conversation_id, r.state) for r in rows] == [(1, "closed")]


def test_staging_ignores_row_order(spark):
    convs = [conversation(i % 3, ts(D, f"09:0{i}:00.000"), ts(D, f"1{i}:00:00.000"), seq=i) for i in range(6)]
    a = sorted(map(tuple, _models(spark, convs, []).staged_conversations.collect()))
    b = sorted(map(tuple, _models(spark, list(reversed(convs)), []).staged_conversations.collect()))
    assert a == b and len(a) == 3


def test_null_ids(spark):
    convs = [conversation(None, ts(D, "09:00:00.000")), conversation(None, ts(D, "09:00:00.000"), seq=2),
             conversation(5, ts(D, "09:00:00.000"))]
    parts = [part(None, 5, ts(D, "09:01:00.000")), part(None, 5, ts(D, "09:02:00.000"), seq=2)]
    m = _models(spark, convs, parts)
    assert [r.conversation_id for r in m.staged_conversations.collect()] == [5]
    staged = m.staged_parts.collect()
    assert len(staged) == 1 and staged[0].part_id is None and staged[0].created_at.minute == 2


# (created, first human admin message, frt_seconds, band, under SLA); None means only a bot replied.
FRT_CASES = [
    ("09:00:00.000", "09:00:00.000", 0, "under_1_min", True),
    ("09:00:00.000", "09:01:00.000", 60, "under_5_min", True),
    ("09:00:00.000", "09:04:59.999", 299, "under_5_min", True),
    ("09:00:00.900", "09:05:00.100", 300, "under_30_min", False),
    ("09:00:00.000", "09:30:00.000", 1800, "under_2_hours", False),
    ("09:00:00.000", "11:00:00.000", 7200, "under_1_day", False),
    ("09:00:00.000", "next 09:00:00.000", 86400, "over_1_day", False),
    ("09:00:00.500", "09:00:00.499", None, "outbound", False),
    ("09:00:00.000", None, None, "no_admin_reply", False),
]


def test_first_response_cases(spark):
    convs, parts = [], []
    for i, (created, reply, *_rest) in enumerate(FRT_CASES):
        convs.append(conversation(i, ts(D, created)))
        parts.append(part(1000 + i, i, ts(D, "08:59:00.000"), author_type="user", author_id="u"))
        if reply is None:
            parts.append(part(2000 + i, i, ts(D, "09:00:01.000"), author_type="bot", author_id="8800001"))
        else:
            day = "2025-10-07" if reply.startswith("next") else D
            parts.append(part(2000 + i, i, ts(day, reply.split()[-1])))
            parts.append(part(3000 + i, i, ts("2025-10-08", "09:00:00.000"), author_id="101"))
    got = {r.conversation_id: r for r in _models(spark, convs, parts).responses.collect()}
    for i, (_c, reply, secs, band, sla) in enumerate(FRT_CASES):
        r = got[i]
        assert (r.frt_seconds, r.frt_bucket, r.is_replied_under_5min) == (secs, band, sla), i
        assert r.is_outbound == (band == "outbound")
        if reply is not None:
            assert r.first_responder_admin_id == "100"
            assert r.frt_minutes == (None if secs is None else secs / 60)


def test_assignment_history(spark):
    parts = [
        part(1, 7, ts(D, "09:00:00.000"), group="Assignment", author_type="bot", author_id="8800001", assigned="100"),
        part(2, 7, ts(D, "09:10:00.000"), group="Assignment", author_type="bot", author_id="8800001", assigned="104"),
        part(3, 7, ts(D, "09:20:00.000"), group="Assignment", author_type="bot", author_id="8800001", assigned="101"),
        part(4, 7, ts(D, "09:30:00.000"), group="Assignment", author_type="bot", author_id="8800001", assigned="104"),
        part(5, 8, ts(D, "09:30:00.000"), group="Assignment", author_type="bot", author_id="8800001",
             assigned=None),
    ]
    m = _models(spark, [conversation(7, ts(D, "08:00:00.000"))], parts)
    rows = m.assignments.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.nb_assignments, r.nb_distinct_assignees, r.nb_support_assignments) == (4, 3, 2)
    assert (r.first_support_assignee_id, r.last_support_assignee_id, r.is_handled_by_support) == ("100", "101", True)
    rollup = m.rollup.collect()[0]
    assert (rollup.nb_assignments, rollup.first_support_assignee_id, rollup.last_support_assignee_id) == (4, "100", "101")


def test_unrated_flags_are_null(spark):
    r = _models(spark, [conversation(1, ts(D, "09:00:00.000"))], []).facts.first()
    assert (r.has_csat, r.is_csat_positive, r.is_csat_negative, r.frt_bucket) == (False, None, None, "no_admin_reply")


def test_agent_grid_and_daily_fact(spark):
    convs = [conversation(1, ts(D, "23:50:00.000"), rating=4, teammate="100", rated_at="2025-10-08T01:00:00+02:00")]
    parts = [part(1, 1, ts("2025-10-07", "00:10:00.000"))]
    m = _models(spark, convs, parts, grid_start=dt.date(2025, 10, 5), as_of=dt.date(2025, 10, 8))
    spine = m.spine.collect()
    active = {r.admin_id for r in spine}
    assert active == {"100", "101", "102", "103", "198"} and len(spine) == 5 * 4
    days = {(r.admin_id, r.date_day): r for r in m.agent_days.collect()}
    tue = days[("100", dt.date(2025, 10, 7))]
    assert (tue.nb_messages_sent, tue.nb_conversations_first_replied, tue.avg_frt_minutes) == (1, 1, 20.0)
    assert days[("100", dt.date(2025, 10, 6))].nb_conversations_first_replied == 0
    assert days[("100", dt.date(2025, 10, 6))].avg_frt_minutes is None
    # The rating time is 2025-10-07 23:00 UTC, so it counts on Tuesday.
    assert tue.nb_csat_received == 1 and tue.pct_csat_positive == 100.0


def test_support_agents_keep_namesakes_and_inactive(spark):
    _c, _p, admins = frames(spark)
    ids = sorted(r.admin_id for r in roster.support_agents(admins).collect())
    assert ids == ["100", "101", "102", "103", "198", "199"]
