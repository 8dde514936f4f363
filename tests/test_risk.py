"""The risk of negative ratings, judged on a later period than it was fitted on."""

from pyspark.sql import functions as F

from helpdesk_lake.operators import customers, risk
from helpdesk_lake.plans.models import SupportModels
from helpdesk_lake.sources.tables import stored
from tests.builders import conversation, frames, part, ts


def signs_of(m):
    known = customers.conversations_with_customer(m.raw_conversations, m.staged_parts).select("conversation_id", "customer_id")
    return risk.with_signs(m.facts, known)


def test_bad_ratings_rank_high_in_a_later_period(spark, data_root):
    signs = stored(signs_of(SupportModels.from_root(spark, f"{data_root}/sf0.1")), "signs")
    later = F.col("conversation_created_at") >= "2025-11-24"
    # Conversations of the later period were neither rated nor known when the model was fitted.
    model = risk.fitted_risk(signs.filter(~later & (F.col("csat_created_at") < "2025-11-24")))
    judged = risk.with_risk(signs.filter(later & F.col("has_csat")), model).select("negative_csat_risk", "is_csat_negative").collect()
    bad, good = ([r[0] for r in judged if r[1] == kind] for kind in (True, False))
    above = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    top = sorted(judged, key=lambda r: -r[0])[: len(judged) // 5]
    lift = sum(r[1] for r in top) / len(top) / (len(bad) / len(judged))
    print(f"ranked right: {above:.3f}, lift of the top fifth: {lift:.2f}")
    assert above > 0.55 and lift > 1.1


def test_only_earlier_ratings_count_as_history(spark):
    rated = '{"rating": 1, "created_at": "%s", "customer": {"type": "user", "id": "c1"}}'
    rows = [
        conversation(1, ts("2025-10-06", "09:00:00.000"), raw_rating=rated % "2025-10-07T09:00:00+0000", assignee="100"),
        conversation(2, ts("2025-10-06", "10:00:00.000"), state="open", tags=[" Bug", None, "bug"]),
        conversation(3, ts("2025-10-08", "10:00:00.000"), state="open"),
    ]
    parts = [part(10 + i, i, ts("2025-10-06", "09:00:00.000"), group="Assignment", assigned="100") for i in (1, 2, 3)]
    parts += [part(20 + i, i, ts("2025-10-08", "11:00:00.000"), author_type="user", author_id="c1") for i in (2, 3)]
    signs = signs_of(SupportModels(*frames(spark, rows, parts)))
    found = {r.conversation_id: r for r in risk.negative_csat_risk(signs).collect()}
    assert set(found) == {2, 3} and all(0 <= r.negative_csat_risk <= 1 for r in found.values())
    assert "was unhappy before" in found[3].signs and "was unhappy before" not in found[2].signs
    assert found[2].signs.count("tag bug") == 1


def test_without_ratings_there_is_no_risk_to_tell(spark):
    open_one = conversation(1, ts("2025-10-06", "09:00:00.000"), state="open")
    given = part(1, 1, ts("2025-10-06", "09:00:00.000"), group="Assignment", assigned="100")
    (row,) = risk.negative_csat_risk(signs_of(SupportModels(*frames(spark, [open_one], [given])))).collect()
    assert row.negative_csat_risk is None
    assert risk.negative_csat_risk(signs_of(SupportModels(*frames(spark)))).isEmpty()
