"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows let through beyond twice the sample, so that small samples are filled too.
SPARE_ROWS = 100


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pd.DataFrame:
    """Columns ``doc_id``, ``text`` and ``label`` of at most ``per_class`` documents of each class.

    The documents with the lowest id hashes are taken, so the same tables give
    the same sample; one with several labels has the smallest.  Rows with a null
    label or text are passed over.  Only the
    sample, which ``per_class`` bounds, reaches the driver.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isNotNull())
    sizes = known.groupBy("label").agg(F.approx_count_distinct("doc_id").alias("_size"))
    # Twice the rows needed are let through by hash, so ranking a class stays small however large the class is.
    share = F.xxhash64("doc_id") / 2.0**64 + 0.5
    low = known.join(F.broadcast(sizes), "label").where(share * F.col("_size") < 2 * per_class + SPARE_ROWS)
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    single = low.groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = single.withColumn("_place", place).where(F.col("_place") <= per_class)
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    rows = texts.join(F.broadcast(chosen.drop("_place")), "doc_id").toPandas()
    return rows.sort_values(["doc_id", "text"], ignore_index=True)
