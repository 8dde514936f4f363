"""Waits, holders, backlog and customers, compared with plain loops over the events."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpdesk_lake.operators import customers, sequences
from helpdesk_lake.operators.ordered import add_earlier
from helpdesk_lake.plans.models import SupportModels
from tests.builders import conversation, frames, part, ts

DAY, NEXT = "2025-10-06", "2025-10-08"
USER = dict(author_type="user", author_id="u1")
ROBOT = dict(author_type="bot", author_id="8800001")


@pytest.fixture(scope="module")
def landed(spark, data_root):
    m = SupportModels.from_root(spark, f"{data_root}/sf0.001")
    return m.with_tables(staged_parts=m.staged_parts.cache(), facts=m.facts.cache())


def by_conversation(parts, keep):
    """Each conversation's events that pass ``keep``, by time, then id, NULL ids first."""
    events = defaultdict(list)
    for row in parts.collect():
        if row.conversation_id is not None and keep(row):
            events[row.conversation_id].append(row)
    for rows in events.values():
        rows.sort(key=lambda r: (r.created_at, r.part_id is not None, r.part_id or 0))
    return events


def crossed(start, end, seconds):
    """Boundaries of a unit between two times."""
    if end is None:
        return None
    return int(end.replace(tzinfo=dt.timezone.utc).timestamp()) // seconds - int(start.replace(tzinfo=dt.timezone.utc).timestamp()) // seconds


def plain_waits(parts):
    out = []
    for cid, rows in by_conversation(parts, lambda r: r.is_message and r.author_type in ("admin", "user", "lead")).items():
        number, since, count = 0, None, 0
        for r in rows:
            if r.author_type != "admin":
                since, count = since or r.created_at, count + 1
            elif since:
                number += 1
                out.append((cid, number, since, count, r.created_at, r.author_id, crossed(since, r.created_at, 1)))
                since, count = None, 0
        if since:
            out.append((cid, number + 1, since, count, None, None, None))
    return sorted(out)


def plain_history(parts):
    replies = by_conversation(parts, lambda r: r.is_message and r.is_admin)
    out = []
    for cid, rows in by_conversation(parts, lambda r: r.is_assignment and r.assigned_to_id is not None).items():
        firsts = [next(group) for _, group in itertools.groupby(rows, key=lambda r: r.assigned_to_id)]
        ends = [r.created_at for r in firsts[1:]] + [None]
        for number, (r, end) in enumerate(zip(firsts, ends, strict=True), 1):
            sent = sum(x.author_id == r.assigned_to_id and r.created_at <= x.created_at and (end is None or x.created_at < end) for x in replies[cid])
            out.append((cid, number, r.assigned_to_id, r.assigned_to_type, r.created_at, end, crossed(r.created_at, end, 60), sent))
    return sorted(out)


def plain_backlog(facts, parts):
    created = {r.conversation_id: r.conversation_created_at for r in facts.collect() if r.is_handled_by_support}
    counts = defaultdict(Counter)
    for at in created.values():
        counts[at.date()]["created"] += 1
    for cid, rows in by_conversation(parts, lambda r: r.part_group in ("Close", "Open")).items():
        is_open = True
        for r in rows:
            if cid in created and r.created_at >= created[cid] and is_open == (r.part_group == "Close"):
                is_open = not is_open
                counts[r.created_at.date()]["reopened" if is_open else "closed"] += 1
    day, still_open, out = min(counts), 0, []
    while day <= max(counts):
        c = counts[day]
        still_open += c["created"] + c["reopened"] - c["closed"]
        out.append((day, c["created"], c["closed"], c["reopened"], still_open))
        day += dt.timedelta(days=1)
    return out


def plain_split(facts, parts):
    """Seconds per state of each closed support conversation, following its events one by one."""
    out = []
    events = by_conversation(parts, lambda r: True)
    for f in facts.collect():
        if not f.is_handled_by_support or f.closed_at is None or f.closed_at < f.conversation_created_at:
            continue
        state, since, spent = "team", f.conversation_created_at, Counter()
        for r in events[f.conversation_id]:
            new = state
            if state == "closed":
                new = "team" if r.part_group == "Open" else state
            elif r.part_group in ("Close", "Snooze"):
                new = {"Close": "closed", "Snooze": "snoozed"}[r.part_group]
            elif r.part_group == "Open":
                new = "team" if state == "snoozed" else state
            elif r.is_message:
                new = {"user": "team", "lead": "team", "admin": "customer"}.get(r.author_type, state)
            now = min(max(r.created_at, f.conversation_created_at), f.closed_at)
            spent[state] += crossed(since, now, 1)
            state, since = new, now
        spent[state] += crossed(since, f.closed_at, 1)
        out.append((f.conversation_id, *(spent[s] for s in ("team", "customer", "snoozed", "closed"))))
    return sorted(out)


def plain_load(facts, parts, support):
    """Conversations held per agent and day, from the spells in which each was open and theirs."""
    events, spells = by_conversation(parts, lambda r: True), defaultdict(list)
    for f in facts.collect():
        if not f.is_handled_by_support:
            continue
        created, holder, is_open, since = f.conversation_created_at, None, False, None
        line = [(r.created_at, 1, r) for r in events[f.conversation_id]] + [(created, 0, None)]
        for at, _, r in sorted(line, key=lambda x: x[:2]) + [(dt.datetime(2100, 1, 1), 1, None)]:
            before = holder if is_open else None
            if r is None:
                is_open = at == created
            elif r.is_assignment and r.assigned_to_id is not None:
                holder = r.assigned_to_id
            elif r.part_group in ("Close", "Open") and at >= created:
                is_open = r.part_group == "Open"
            if before != (holder if is_open else None):
                if before is not None and since < at:
                    spells[before].append((since, at))
                since = at
    out = []
    for day, *_ in plain_backlog(facts, parts):
        start = dt.datetime.combine(day, dt.time())
        end = start + dt.timedelta(days=1)
        for agent in support.collect():
            held = [(max(a, start), min(b, end), b) for a, b in spells[agent.admin_id] if a < end and b > start]
            most = max((sum(a <= at < b for a, b, _ in held) for at, *_ in held), default=0)
            mean = sum((b - a).total_seconds() for a, b, _ in held) / 86400
            out.append((agent.admin_id, day, most, round(mean, 6), sum(last >= end for *_, last in held)))
    return sorted(out)


def load(m):
    rows = sequences.agent_open_load(m.facts, m.staged_parts, m.support).collect()
    return sorted((r.admin_id, r.date_day, r.max_open, round(r.avg_open, 6), r.nb_open_end) for r in rows)


def plain(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_landed_events_give_what_plain_loops_give(landed):
    parts = landed.staged_parts
    assert plain(sequences.reply_waits(parts)) == sorted(plain_waits(parts), key=str)
    assert plain(sequences.assignee_history(parts, landed.messages)) == sorted(plain_history(parts), key=str)
    assert [tuple(r) for r in sequences.daily_backlog(landed.facts, parts).collect()] == plain_backlog(landed.facts, parts)

    assert sorted(map(tuple, sequences.resolution_time_split(landed.facts, parts).collect())) == plain_split(landed.facts, parts)
    assert load(landed) == plain_load(landed.facts, parts, landed.support)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up events with equal times, missing ids, repeated assignments and double closes."""
    noon = ts(DAY, "12:00:00.000")
    parts = [
        part(1, 1, ts(DAY, "09:00:00.000"), group="Assignment", assigned="100", **ROBOT),
        part(2, 1, ts(DAY, "09:00:30.900"), **USER),
        part(3, 1, ts(DAY, "09:30:00.000"), group="Assignment", assigned="100", **ROBOT),
        part(4, 1, ts(DAY, "09:40:00.000"), author_id="100"),
        part(None, 1, noon, group="Assignment", assigned="101", **ROBOT),
        part(5, 1, noon, group="Assignment", assigned="100", **ROBOT),
        part(6, 1, noon, author_id="100"),
        part(7, 1, noon, author_type="lead", author_id="u2"),
        part(8, 1, ts(NEXT, "08:00:00.000"), **USER),
        part(9, 1, ts(NEXT, "08:00:00.000"), **ROBOT),
        part(20, 1, ts("2025-10-05", "10:00:00.000"), group="Close"),
        part(21, 1, ts(DAY, "08:00:00.000"), group="Open"),
        part(22, 1, ts(DAY, "13:00:00.000"), group="Close"),
        part(23, 1, ts(DAY, "14:00:00.000"), group="Close"),
        part(24, 1, ts(NEXT, "09:00:00.000"), group="Open"),
        part(30, None, noon, **USER),
        part(31, 99, noon, **USER),
    ]
    return SupportModels(*frames(spark, [conversation(1, ts(DAY, "07:00:00.000"))], parts))


def test_odd_events(odd):
    waits = plain(sequences.reply_waits(odd.staged_parts))
    assert waits == sorted(plain_waits(odd.staged_parts), key=str)
    assert [(w[0], w[1], w[3], w[5], w[6]) for w in waits] == [(1, 1, 1, "100", 2370), (1, 2, 2, None, None), (99, 1, 1, None, None)]
    history = plain(sequences.assignee_history(odd.staged_parts, odd.messages))
    assert history == sorted(plain_history(odd.staged_parts), key=str)
    # The spell that began and ended at noon holds no message.
    assert [(h[1], h[2], h[6], h[7]) for h in history] == [(1, "100", 180, 1), (2, "101", 0, 0), (3, "100", None, 1)]
    backlog = [tuple(r)[1:] for r in sequences.daily_backlog(odd.facts, odd.staged_parts).collect()]
    assert backlog == [(1, 1, 0, 0), (0, 0, 0, 0), (0, 0, 1, 1)]
    split = plain(sequences.resolution_time_split(odd.facts, odd.staged_parts))
    assert split == plain_split(odd.facts, odd.staged_parts) and sum(split[0][1:]) == 7 * 3600
    assert load(odd) == plain_load(odd.facts, odd.staged_parts, odd.support)


def test_empty_exports(spark):
    m = SupportModels(*frames(spark))
    assert sequences.reply_waits(m.staged_parts).isEmpty()
    assert sequences.assignee_history(m.staged_parts, m.messages).isEmpty()
    assert sequences.daily_backlog(m.facts, m.staged_parts).isEmpty()
    assert sequences.resolution_time_split(m.facts, m.staged_parts).isEmpty()
    assert sequences.agent_open_load(m.facts, m.staged_parts, m.support).isEmpty()


def test_slices_of_a_busy_key_join_up(spark):
    rows = spark.range(5000).selectExpr("1L AS key", "timestamp_seconds(id * 60) AS at", "id")
    out = add_earlier(rows, "key", ("at", "id"), latest={"previous": F.col("id")}, counts={"even": F.col("id") % 2 == 0})
    assert all(r.previous == (r.id - 1 if r.id else None) and r.even == (r.id + 1) // 2 for r in out.collect())
    following = add_earlier(rows, "key", ("at", "id"), latest={"next": F.col("id")}, backwards=True)
    assert all(r.next == (r.id + 1 if r.id < 4999 else None) for r in following.collect())


def test_customers_and_what_they_come_back_with(spark):
    # A rating that was asked for but not given names the customer too.
    rated = '{"rating": %s, "customer": {"type": "user", "id": "c1"}}'
    conversations = [
        conversation(1, ts(DAY, "09:00:59.000"), raw_rating=rated % 2, tags=["bug", None]),
        conversation(2, ts(DAY, "09:02:00.000"), raw_rating=rated % "null", tags=[None, "billing"]),
        conversation(3, ts(DAY, "10:00:00.000"), tags=["billing"]),
        conversation(4, ts(DAY, "10:00:00.000")),
        conversation(5, ts(DAY, "10:00:00.000")),
    ]
    parts = [
        part(2, 3, ts(DAY, "10:00:00.000"), author_type="lead", author_id="c1"),
        part(3, 3, ts(DAY, "10:00:00.000"), author_type="user", author_id="c2"),
        part(4, 4, ts(DAY, "10:00:00.000"), author_type="user", author_id="c2"),
        part(5, 4, ts(DAY, "09:00:00.000"), author_type="bot", author_id="b"),
        part(6, 99, ts(DAY, "10:00:00.000"), author_type="user", author_id="c9"),
    ]
    m = SupportModels(*frames(spark, conversations, parts))
    known = customers.conversations_with_customer(m.raw_conversations, m.staged_parts)
    assert [r[:4] for r in plain(customers.customer_history(known))] == [("c1", 3, 1, 1), ("c2", 1, 0, 0)]
    assert plain(customers.repeat_contacts(known)) == [(2, "c1", 1, 2, False, 2), (3, "c1", 2, 58, True, None)]


def test_every_customer_has_one_repeat_fewer_than_conversations(landed):
    known = customers.conversations_with_customer(landed.raw_conversations, landed.staged_parts)
    counts = {r.customer_id: r.nb_conversations for r in customers.customer_history(known).collect()}
    repeats = Counter(r.customer_id for r in customers.repeat_contacts(known).collect())
    assert sum(counts.values()) == known.count()
    assert {c: n - 1 for c, n in counts.items() if n > 1} == repeats
