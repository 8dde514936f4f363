"""Themes of remarks (all made up for the test)."""

from collections import defaultdict

from helpdesk_lake.operators.themes import remark_themes
from helpdesk_lake.plans.models import SupportModels
from tests.builders import conversation, frames, part, ts

REMARKS = {
    "The export still FAILS.\nHow do I get my data?": {"bug", "usage question"},
    "Encore un bug, et il manque un bouton": {"bug", "feature request"},
    "It doesn’t work": {"bug"},
    "Je n'ai pas compris la réponse": {"usage question"},
    "Would be nice to have a dark mode": {"feature request"},
    "Excellent talent, debugged in no time": {"other"},
    "👍": {"other"},
}


def test_remarks_are_sorted_by_theme(spark):
    at = ts("2025-10-06", "09:00:00.000")
    rows = [conversation(i, at, rating=3, remark=text) for i, text in enumerate([*REMARKS, " ", None], 1)]
    parts = [part(100 + i, i, at, group="Assignment", assigned="100") for i in range(1, len(rows) + 1)]
    found = defaultdict(set)
    for r in remark_themes(SupportModels(*frames(spark, rows, parts)).facts).collect():
        found[r.csat_remark].add(r.theme)
    assert found == REMARKS
    assert remark_themes(SupportModels(*frames(spark)).facts).isEmpty()
