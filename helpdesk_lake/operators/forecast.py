"""Forecast of weekly support volume, judged by what it would have said in past weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpdesk_lake.operators.reports import scoped_facts

HORIZON_WEEKS = 13
#: Weeks that a forecast looks back on.
LOOK_BACK = 8
#: Share of actual volumes that should lie within the range.
RANGE_SHARE = 0.8
#: How much of the weekly change each further week keeps.
DAMPING = 0.8


def weekly_volumes(facts: DataFrame) -> DataFrame:
    """``week_start``, ``week_no`` and ``volume`` of every complete week, weeks without conversations included."""
    daily = scoped_facts(facts).groupBy(F.to_date("conversation_created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # From here on there are only a few rows: one per day, then one per week.
    bounds = daily.agg(F.date_trunc("week", F.min("day")).cast("date").alias("first"), F.date_sub(F.date_trunc("week", F.date_add(F.max("day"), 1)), 7).alias("last"))
    weeks = bounds.filter("first <= last").select(F.posexplode(F.expr("sequence(first, last, interval 7 days)")).alias("week_no", "week_start"))
    counted = daily.groupBy(F.date_trunc("week", "day").cast("date").alias("week_start")).agg(F.sum("n").alias("volume"))
    return weeks.join(counted, "week_start", "left").fillna(0, ["volume"])


def forecasts(weeks: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """What each week with enough weeks behind it says about the next ones: ``made_after``, ``week_no``, ``week_start``, ``expected``.

    The mean of the last weeks, plus their trend as far as it explains them: random
    ups and downs hardly tilt the forecast, a steady rise does.  The trend fades, so
    that a few weeks never promise a collapse or a boom months ahead.
    """
    recent = Window.orderBy("week_no").rowsBetween(1 - LOOK_BACK, 0)
    y, x = F.col("volume").cast("double"), F.col("week_no").cast("double")
    trend = F.coalesce(F.regr_slope(y, x).over(recent) * F.regr_r2(y, x).over(recent), F.lit(0.0))
    fitted = weeks.select(
        F.col("week_no").alias("made_after"), "week_start",
        F.avg(y).over(recent).alias("level"), trend.alias("trend"), F.avg(x).over(recent).alias("middle"), F.count(y).over(recent).alias("behind"),
    )
    ahead = fitted.filter(F.col("behind") == LOOK_BACK).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    steps = F.col("made_after") - F.col("middle") + DAMPING * (1 - F.pow(F.lit(DAMPING), "ahead")) / (1 - DAMPING)
    return ahead.select(
        "made_after",
        (F.col("made_after") + F.col("ahead")).alias("week_no"),
        F.date_add("week_start", 7 * F.col("ahead")).alias("week_start"),
        F.greatest(F.col("level") + F.col("trend") * steps, F.lit(0.0)).alias("expected"),
    )


def weekly_volume_forecast(facts: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Support conversations expected in each of the weeks after the last complete one.

    ``low`` and ``high`` enclose :data:`RANGE_SHARE` of past volumes, relative to what
    would have been forecast for them; NULL if there are no past forecasts to judge by.
    Yearly seasons are not modelled.  No rows with under eight complete weeks.
    """
    weeks = weekly_volumes(facts)
    made = forecasts(weeks, horizon)
    tail = (1 - RANGE_SHARE) / 2
    judged = made.join(weeks.select("week_no", "volume"), "week_no", "left")
    every = Window.partitionBy()
    error = F.when(F.col("expected") > 0, F.col("volume") / F.col("expected"))
    ranged = judged.select(
        "made_after", "week_start", "expected",
        F.percentile(error, F.lit(tail)).over(every).alias("lowest"), F.percentile(error, F.lit(1 - tail)).over(every).alias("highest"),
        F.max("made_after").over(every).alias("latest"),
    )
    return ranged.filter("made_after = latest").select(
        "week_start",
        "expected",
        (F.col("expected") * F.col("lowest")).alias("low"),
        (F.col("expected") * F.col("highest")).alias("high"),
    ).orderBy("week_start")
