"""Small raw export rows built by the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from helpdesk_lake.sources.exports import ADMINS_SCHEMA, CONVERSATION_EXPORT_SCHEMA, PART_EXPORT_SCHEMA

LOADED = dt.datetime(2025, 10, 1, 12, 0, 0)


def ts(day: str, clock: str) -> str:
    """Export time text, e.g. ts('2025-10-06', '09:00:00.000')."""
    return f"{day} {clock} Z"


def conversation(
    cid,
    created,
    updated=None,
    seq=1,
    state="closed",
    rating=None,
    remark=None,
    rated_at="2025-10-07T09:00:00+0000",
    teammate=None,
    tags=None,
    assignee=None,
    priority="not_priority",
    waiting=None,
    snoozed=None,
    read=True,
    raw_rating=None,
):
    if raw_rating is None and rating is not None:
        body = {"type": "conversation_rating", "rating": rating, "remark": remark, "created_at": rated_at}
        if teammate is not None:
            body["teammate"] = {"type": "admin", "id": teammate}
        raw_rating = json.dumps(body)
    tag_text = None if tags is None else json.dumps([{"type": "tag", "id": "1", "name": t} for t in tags])
    assignee_text = None if assignee is None else json.dumps({"type": "admin", "id": assignee})
    return (
        cid, created, updated or created, waiting, snoozed, state, state == "open", read, priority,
        assignee_text, raw_rating, tag_text, seq, LOADED,
    )


def part(pid, cid, created, group="Message", author_type="admin", author_id="100", assigned=None, seq=1,
         updated=None, notified=None, conv_created=None):
    author = json.dumps({"type": author_type, "id": author_id})
    assigned_text = None if assigned is None else f"{{'type': 'admin', 'id': '{assigned}'}}"
    return (
        pid, cid, created, updated or created, notified, conv_created or created, group, author,
        assigned_text, seq, LOADED,
    )


ROSTER = [
    ("100", "agent_a", "Support", True),
    ("101", "agent_b", "Support", True),
    ("102", "agent_c", "Support", True),
    ("103", "agent_c", "Support", True),
    ("198", "agent_idle", "Support", True),
    ("199", "agent_gone", "Support", False),
    ("104", "sales_x", "Sales", True),
    ("105", "other_y", None, True),
]


def frames(spark, conversations=(), parts=(), admins=ROSTER):
    return (
        spark.createDataFrame(list(conversations), CONVERSATION_EXPORT_SCHEMA),
        spark.createDataFrame(list(parts), PART_EXPORT_SCHEMA),
        spark.createDataFrame(list(admins), ADMINS_SCHEMA),
    )
