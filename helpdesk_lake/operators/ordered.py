"""What a key's earlier rows hold, for keys that may own a large share of all rows.

A plain window sends all rows of a key to one task.  Here each key's rows are cut
into time slices: windows run inside the slices, one summary row per slice carries
over what the slices before it hold, and both are joined.  No task ever takes
more than one slice of a key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpdesk_lake.sources.tables import stored


def add_earlier(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    latest: Mapping[str, Column] | None = None,
    counts: Mapping[str, Column] | None = None,
    backwards: bool = False,
    slice_unit: str = "hour",
) -> DataFrame:
    """Add what the rows before each row, in its key, hold.

    ``order`` names a timestamp and the columns that settle its ties, NULLs first.
    ``latest`` adds the last non-NULL value of an expression among the rows before,
    NULL if there is none; ``counts`` adds the number of those where a condition is
    true.  With ``backwards`` the order is reversed, so these are the rows after.
    The rows are stored first, as they are read twice.
    """
    latest, counts = dict(latest or {}), dict(counts or {})
    moment = F.unix_seconds(F.date_trunc(slice_unit, F.col(order[0])))
    # Rows without a time come first, in a slice of their own.
    sliced = stored(rows.withColumn("_slice", F.coalesce(moment, F.lit(-(1 << 62)))), "ordered-rows")

    place = F.struct(*[F.col(c) for c in order])
    last_by = F.min_by if backwards else F.max_by
    held = sliced.groupBy(key, "_slice").agg(
        *[last_by(value, F.when(value.isNotNull(), place)).alias(name) for name, value in latest.items()],
        *[F.count_if(condition).alias(name) for name, condition in counts.items()],
    )

    def ordered(*columns: str) -> list[Column]:
        return [F.col(c).desc_nulls_last() if backwards else F.col(c).asc_nulls_first() for c in columns]

    before = (Window.unboundedPreceding, -1)
    slices = Window.partitionBy(key).orderBy(*ordered("_slice")).rowsBetween(*before)
    carried = held.select(
        F.col(key).alias("_key"),
        F.col("_slice").alias("_carried_slice"),
        *[F.last(name, ignorenulls=True).over(slices).alias(f"_carried_{name}") for name in latest],
        *[F.coalesce(F.sum(name).over(slices), F.lit(0)).alias(f"_carried_{name}") for name in counts],
    )
    inside = Window.partitionBy(key, "_slice").orderBy(*ordered(*order)).rowsBetween(*before)
    joined = sliced.join(carried, (F.col(key) == F.col("_key")) & (F.col("_slice") == F.col("_carried_slice")))
    return joined.select(
        *rows.columns,
        *[
            F.coalesce(F.last(value, ignorenulls=True).over(inside), F.col(f"_carried_{name}")).alias(name)
            for name, value in latest.items()
        ],
        *[
            (F.count_if(condition).over(inside) + F.col(f"_carried_{name}")).alias(name)
            for name, condition in counts.items()
        ],
    )
