"""The KPI cube, the corrected rating share and the volume forecast."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpdesk_lake.operators import forecast, reports
from helpdesk_lake.plans import jobs
from helpdesk_lake.plans.models import SupportModels
from tests.builders import frames


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return SupportModels.from_root(spark, f"{data_root}/sf0.01").facts.cache()


def test_cube_counts_every_conversation_once_per_combination(facts):
    volumes = defaultdict(int)
    for r in facts.filter("is_handled_by_support").collect():
        for tag in [(False, None)] + [(True, t) for t in {t for t in r.tag_names or [] if t is not None} or {None}]:
            for week in ((False, None), (True, r.conversation_created_week)):
                for agent in ((False, None), (True, r.first_responder_admin_id)):
                    volumes[week, agent, tag] += 1
    rows = reports.kpi_cube(facts).collect()
    assert len(rows) == len(volumes)
    for r in rows:
        assert volumes[(r.by_week, r.conversation_created_week), (r.by_agent, r.admin_id), (r.by_tag, r.tag_name)] == r.volume


def test_cube_split_by_week_is_the_weekly_trend(facts):
    trend = reports.weekly_trend(facts)
    weekly = reports.kpi_cube(facts).filter("by_week AND NOT by_agent AND NOT by_tag").select(trend.columns)
    assert sorted(map(tuple, weekly.collect())) == [tuple(r) for r in trend.collect()]


def test_stored_kpis_are_replaced(spark, data_root, scratch):
    first = jobs.kpi_store(spark, f"{data_root}/sf0.001", scratch).count()
    assert jobs.kpi_store(spark, f"{data_root}/sf0.001", scratch).count() == first
    assert spark.read.parquet(f"{scratch}/dashboard/support_kpis").count() == first


def test_slow_bands_weigh_as_much_as_their_conversations(spark):
    week, other = dt.date(2025, 10, 6), dt.date(2025, 10, 13)
    # Fast: 2 of 2 rated and good.  Slow: 1 of 6 rated, and bad.  The third band has no rating.
    rows = [(week, "fast", True, True)] * 2 + [(week, "slow", True, False)] + [(week, "slow", False, None)] * 5 + [(week, "none", False, None)] * 2
    rows += [(other, "fast", False, None)]
    facts = spark.createDataFrame(rows, "conversation_created_week date, frt_bucket string, has_csat boolean, is_csat_positive boolean")
    facts = facts.withColumn("is_handled_by_support", F.lit(True)).withColumn("is_outbound", F.lit(False))
    first, second = reports.csat_weighted_weekly(facts).collect()
    assert tuple(first)[1:] == (10, 3, pytest.approx(200 / 3), 25.0, 80.0)
    assert tuple(second)[1:] == (1, 0, None, None, 0.0)


def test_forecasts_beat_the_last_week_and_keep_their_range(facts):
    weeks = {r.week_no: r.volume for r in forecast.weekly_volumes(facts).collect()}
    past = [r for r in forecast.forecasts(forecast.weekly_volumes(facts)).collect() if r.week_no in weeks]
    error = sum(abs(r.expected - weeks[r.week_no]) for r in past)
    assert past and error < sum(abs(weeks[r.made_after] - weeks[r.week_no]) for r in past)
    ahead = forecast.weekly_volume_forecast(facts).collect()
    assert len(ahead) == forecast.HORIZON_WEEKS and all(r.low < r.expected < r.high for r in ahead)


def test_range_holds_for_weeks_held_out(spark):
    days = spark.range(7 * 60).selectExpr("date_add(DATE'2024-09-02', CAST(id AS INT)) AS day", "CAST(10 + pmod(xxhash64(id), 15) AS INT) AS n")
    facts = days.select(F.col("day").cast("timestamp").alias("conversation_created_at"), F.explode(F.sequence(F.lit(1), "n")), F.lit(True).alias("is_handled_by_support"))
    actual = {r.week_start: r.volume for r in forecast.weekly_volumes(facts).collect()}
    judged = []
    # Three spans of thirteen weeks, each forecast from the weeks before it.
    for known in (21, 34, 47):
        before = facts.filter(F.col("conversation_created_at") < F.lit(min(actual) + dt.timedelta(weeks=known)))
        judged += [r.low <= actual[r.week_start] <= r.high for r in forecast.weekly_volume_forecast(before).collect()]
    assert len(judged) == 39 and abs(sum(judged) / 39 - forecast.RANGE_SHARE) <= 0.15


def test_volumes_of_a_growing_team_and_of_none(spark):
    days = spark.range(7 * 20 + 3).selectExpr("date_add(DATE'2025-09-01', CAST(id AS INT)) AS day", "CAST(id / 7 AS INT) + 10 AS n")
    facts = days.select(F.col("day").cast("timestamp").alias("conversation_created_at"), F.explode(F.sequence(F.lit(1), "n")), F.lit(True).alias("is_handled_by_support"))
    ahead = forecast.weekly_volume_forecast(facts).collect()
    # The begun twenty-first week is left out, and forecast.
    assert ahead[0].week_start == dt.date(2025, 9, 1) + dt.timedelta(weeks=20)
    assert 7 * 29 < ahead[0].expected <= 7 * 30 and ahead[-1].expected > ahead[0].expected
    assert forecast.weekly_volume_forecast(SupportModels(*frames(spark)).facts).isEmpty()
