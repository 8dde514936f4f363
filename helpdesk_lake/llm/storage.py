"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from helpdesk_lake.session import shared_work_dir


BATCH_BYTES = 4 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_work_dir(spark)}/{name}-{uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and Spark knows
    the table's true size when it picks a join.
    """
    path = new_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of a few megabytes, so that long ones do not fill an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
