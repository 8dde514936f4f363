"""Writing and reading the layered tables (staging, intermediate, marts)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from helpdesk_lake.session import shared_work_dir


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_table(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    partition_by: list[str] | None = None,
) -> str:
    """Replace the Parquet table ``<root>/<layer>/<name>`` with ``df``.

    Every run overwrites the whole table, so reruns never append.
    """
    path = layer_path(root, layer, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(
    spark: SparkSession, root: str, layer: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a stored table; passing the schema it was written with skips footer inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(layer_path(root, layer, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared work folder and read it back.

    Later steps start from files that outlive any executor instead of computing ``df`` again.
    """
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
