"""Metric expressions: durations, FRT bands, CSAT flags, exact rounding.

Shares and rounded means are computed in integer arithmetic so that halves
round away from zero exactly, whatever binary floating point would make of
``x.x5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from helpdesk_lake.config import DEFAULT_CONFIG, SupportConfig


def boundary_diff(unit: str, start: Column, end: Column) -> Column:
    """Number of ``second`` or ``minute`` boundaries crossed from start to end.

    Both sides are truncated to the unit first, so 10:00:59.900 to
    10:01:00.100 is one second and one minute.
    """
    secs = F.unix_seconds(F.date_trunc(unit, end)) - F.unix_seconds(F.date_trunc(unit, start))
    if unit == "second":
        return secs.cast("bigint")
    if unit == "minute":
        return (secs / 60).cast("bigint")
    raise ValueError(f"unsupported unit {unit!r}")


def frt_band(frt_seconds: Column, is_outbound: Column, cfg: SupportConfig = DEFAULT_CONFIG) -> Column:
    """First matching band: outbound, no reply, then by upper bound, else the slowest."""
    expr = F.when(is_outbound, F.lit(cfg.outbound_band)).when(
        frt_seconds.isNull(), F.lit(cfg.no_reply_band)
    )
    for name, upper in cfg.frt_band_edges:
        expr = expr.when(frt_seconds < upper, F.lit(name))
    return expr.otherwise(F.lit(cfg.slowest_band))


def band_rank(band: Column, cfg: SupportConfig = DEFAULT_CONFIG) -> Column:
    """Position of a band in report order (fastest first, then no reply, then outbound)."""
    return F.array_position(F.array(*[F.lit(b) for b in cfg.band_order]), band)


def band_label(band: Column, cfg: SupportConfig = DEFAULT_CONFIG) -> Column:
    labels = F.create_map(*[x for pair in cfg.frt_band_labels for x in (F.lit(pair[0]), F.lit(pair[1]))])
    return labels[band]


def csat_flags(rating: Column, cfg: SupportConfig = DEFAULT_CONFIG) -> list[Column]:
    """``has_csat`` (never NULL), and positive / negative flags (NULL when unrated)."""
    return [
        rating.isNotNull().alias("has_csat"),
        (rating >= cfg.csat_positive_min).alias("is_csat_positive"),
        (rating <= cfg.csat_negative_max).alias("is_csat_negative"),
    ]


def kpi_status(col: Column, good: float = 70.0, warning: float = 50.0) -> Column:
    """Grade a percentage: good, warning, bad, or NULL for NULL."""
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(col >= good, F.lit("good"))
        .when(col >= warning, F.lit("warning"))
        .otherwise(F.lit("bad"))
    )


def _round_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    ``num`` and ``den`` are integer-valued; NULL when ``den`` is 0 or NULL.
    The quotient is taken in integer arithmetic: floor((2|n| + |d|) / 2|d|).
    """
    f = 10**scale
    n = num.cast("bigint") * f
    d = den.cast("bigint")
    top = F.abs(n) * 2 + F.abs(d)
    bottom = F.abs(d) * 2
    whole = ((top - F.pmod(top, bottom)) / bottom).cast("bigint")
    signed = whole * (F.signum(n) * F.signum(d)).cast("bigint")
    return F.when(d != 0, signed.cast("double") / f)


def pct(part: Column, whole: Column, scale: int = 1) -> Column:
    """100 * part / whole, rounded half away from zero; NULL when whole is 0."""
    return _round_ratio(part.cast("bigint") * 100, whole, scale)


def ratio(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half away from zero (mean of integers, for instance)."""
    return _round_ratio(num, den, scale)


def raw_pct(part: Column, whole: Column) -> Column:
    """Unrounded 100 * part / whole as a double; NULL when whole is 0."""
    return F.when(whole != 0, (part.cast("bigint") * 100).cast("double") / whole.cast("double"))


def count_true(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def round_half_away(col: Column, scale: int) -> Column:
    """Round a double whose value is exact at twice the target precision.

    Used for medians of whole numbers, which are integers or halves.
    """
    f = 10**scale
    return F.signum(col) * F.floor(F.abs(col) * f + 0.5) / f


def seconds_median_to_minutes(median_seconds: Column, scale: int = 1) -> Column:
    """Median of whole seconds (an integer or a half) as minutes, rounded exactly."""
    # minutes = m / 60; with m a multiple of 0.5, 2m is a whole number.
    twice = F.round(median_seconds * 2, 0).cast("bigint")
    return _round_ratio(twice, F.lit(120), scale)
