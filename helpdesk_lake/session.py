"""Session settings the analytics rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Export times are UTC text; dates, hours and week starts are reported in UTC,
    so every job runs with a UTC session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Jobs
    that keep state or cut lineage write below it, never to a machine-local
    temporary folder.  When the session names none, a folder inside the
    session's warehouse (shared storage on a cluster) becomes the context's
    checkpoint dir.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named:
        named = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_helpdesk_lake_work"
        spark.sparkContext.setCheckpointDir(named)
    return named.rstrip("/")
