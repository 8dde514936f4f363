"""Mix document sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the
natural mix and 0 makes all sources equal.  The exponent is bisected to reach a
target entropy or to respect a limit on repetition.  Weights turn into passes
over each source; every pass is a permutation of its own, and the last may stop
early when the source's budget is spent.  Passes are spread over one order that
is cut into blocks, so that each block has the target mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpdesk_lake.llm.storage import read_table, stored

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
#: Each pass is added up in so many slices, so that no source is ever sorted whole.
SLICES = 4096
STEPS = 24


def with_tokens(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words of each whole text; null texts have none."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("tokens"))


def exponent(totals: DataFrame, entropy_share: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent from 0 to 1 that meets one of two targets, by bisection over small aggregates.

    ``entropy_share``: the largest exponent whose weights reach that share of the
    highest entropy.  ``max_repeats``: the smallest at which no source is passed
    over more often than this, while every source is passed over at least once.
    """
    total = float(totals.agg(F.sum("tokens")).first()[0] or 0)
    if not total:
        return 1.0
    share = F.col("tokens") / F.lit(total)

    def flat_enough(power: float) -> bool:
        """Whether the weights are at least as even as the target, or as the limit allows."""
        if entropy_share is None:
            repeats = F.pow(share, F.lit(power - 1))
            return totals.agg(F.max(repeats) / F.min(repeats)).first()[0] >= max_repeats
        raised = F.pow(share, F.lit(power))
        size, logs, count = totals.agg(F.sum(raised), F.sum(raised * F.log(share)), F.count("*")).first()
        return math.log(size) - power * logs / size >= entropy_share * math.log(count)

    even, natural = 0.0, 1.0
    if not flat_enough(even):
        return even
    for _ in range(STEPS):
        middle = (even + natural) / 2
        even, natural = (middle, natural) if flat_enough(middle) else (even, middle)
    return even if entropy_share is not None else natural


def _place(number: Column) -> Column:
    """A document's place, from 0 to 1, in the permutation of one pass."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", number), 11) / F.lit(float(1 << 53))


def passes(sizes: DataFrame, totals: DataFrame, power: float, budget_tokens: int | None = None) -> DataFrame:
    """Per source: ``weight``, ``copies``, whole passes ``full``, and the place ``stop`` at which one more pass ends.

    Without a budget, the least repeated source is passed over exactly once, so
    that no document is lost; a smaller budget cuts sources short.
    """
    raised = F.pow(F.col("tokens").cast("double"), F.lit(power))
    size, most = totals.agg(F.sum(raised), F.max(F.col("tokens") / raised)).first()
    size = size or 1.0
    budget = float(budget_tokens) if budget_tokens is not None else (most or 0.0) * size
    copies = F.round(raised / F.lit(size) * F.lit(budget) / F.col("tokens"), 6)
    plan = totals.select("source", "tokens", (raised / F.lit(size)).alias("weight"), copies.alias("copies"), F.floor(copies).alias("full"))
    known = plan.select(F.col("source").alias("of"), "full", ((F.col("copies") - F.col("full")) * F.col("tokens")).alias("rest"))
    last = sizes.join(known.where("rest > 0"), F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "tokens", "rest", _place(F.col("full") + 1).alias("place")
    )
    last = last.withColumn("slice", F.floor(F.col("place") * SLICES))
    slices = last.groupBy("of", "rest", "slice").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("of").orderBy("slice")) - F.col("tokens")
    cut = slices.select("of", "slice", "tokens", (F.col("rest") - before).alias("left")).where("left >= 0 and left < tokens")
    inside = last.join(cut.select(F.col("of").alias("cut_of"), F.col("slice").alias("cut_slice"), "left"), F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("slice") == F.col("cut_slice")))
    used = F.sum("tokens").over(Window.partitionBy("of").orderBy("place"))
    fitting = inside.select("of", "slice", "place", (used <= F.col("left")).alias("fits"))
    stops = fitting.groupBy("of").agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))), F.min("slice") / F.lit(float(SLICES))).alias("stop"))
    joined = plan.join(stops, F.col("source").eqNullSafe(F.col("of")), "left")
    return joined.select("source", "weight", "copies", "full", F.coalesce("stop", F.lit(-1.0)).alias("stop"))


def mixed(docs: DataFrame, plan: DataFrame, total_tokens: float, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every row of ``docs`` as often as its source's passes take it, with ``_pass``, ``_position`` and ``_block``.

    Reading by ``_position`` (0 to 1) gives each source's passes one after another,
    and every block the target mix.  Rows of a null source form a source.
    """
    blocks = max(round(total_tokens / block_tokens), 1)
    plan = plan.select(*(F.col(name).alias(f"_{name}") for name in plan.columns))
    taken = docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    more = (_place(F.col("_full") + 1) <= F.col("_stop")).cast("long")
    taken = taken.withColumn("_times", F.col("_full") + more).where("_times > 0")
    taken = taken.withColumn("_pass", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times"))))
    position = F.least((F.col("_pass") - 1 + _place(F.col("_pass"))) / F.greatest("_copies", F.lit(1e-9)), F.lit(1 - 1e-12))
    taken = taken.withColumn("_position", position)
    return taken.withColumn("_block", F.floor(F.col("_position") * blocks)).drop("_source", "_copies", "_full", "_stop", "_times")


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, budget_tokens: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The mixed rows of ``docs`` and their token counts, at the most even weights that ``max_repeats`` allows."""
    sizes = stored(with_tokens(docs), "document-tokens")
    totals = stored(sizes.groupBy("source").agg(F.greatest(F.sum("tokens"), F.lit(1)).alias("tokens")), "source-tokens")
    plan = stored(passes(sizes, totals, exponent(totals, max_repeats=max_repeats), budget_tokens), "source-passes")
    tokens = totals.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    total = tokens.agg(F.sum(F.col("tokens") * F.col("copies"))).first()[0] or 0
    return mixed(docs, plan, float(total)), mixed(sizes, plan, float(total))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and pass: its source's weight, its words, and its place in the mixed order."""
    _, taken = mix_sources(read_table(spark, data_dir, "documents"))
    return taken.select(
        "doc_id", "source", "tokens", F.col("_weight").alias("weight"), F.col("_pass").alias("pass"),
        F.col("_block").alias("block"), F.col("_position").alias("position"),
    )


def repeat_to_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents repeated to the target mix, all columns unchanged; every document stays at least once."""
    taken, _ = mix_sources(docs)
    return taken.select(*docs.columns)
