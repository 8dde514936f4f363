"""Readers of the raw helpdesk exports with declared schemas.

The exports are landed by a replication tool: a record appears once per
exported version.  Readers never infer types: each declared column is selected
by name and must exist, and a missing input is an error.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONVERSATION_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("waiting_since", T.StringType()),
        T.StructField("snoozed_until", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("open", T.BooleanType()),
        T.StructField("read", T.BooleanType()),
        T.StructField("priority", T.StringType()),
        T.StructField("assignee", T.StringType()),
        T.StructField("conversation_rating", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("_sdc_sequence", T.LongType()),
        T.StructField("_sdc_batched_at", T.TimestampType()),
    ]
)

PART_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("conversation_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("notified_at", T.StringType()),
        T.StructField("conversation_created_at", T.StringType()),
        T.StructField("part_group", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("assigned_to", T.StringType()),
        T.StructField("_sdc_sequence", T.LongType()),
        T.StructField("_sdc_batched_at", T.TimestampType()),
    ]
)

ADMINS_SCHEMA = T.StructType(
    [
        T.StructField("admin_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

CONVERSATION_EXPORT = "conversation_exports"
PART_EXPORT = "conversation_part_exports"
ADMINS = "admins"


def table_path(root: str, name: str) -> str:
    """Location of a landed table: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    A declared column missing from ``df`` is an error; extra columns are dropped.
    """
    present = {f.name.lower(): f.name for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{source} lacks declared columns: {', '.join(missing)}")
    return df.select(
        *[df[present[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_export(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    multi_line: bool = True,
) -> DataFrame:
    """Read one export with a declared schema.

    ``fmt`` is ``parquet`` or ``csv``.  CSV exports have a header row, cells
    holding JSON with doubled quotes and remarks with embedded newlines, so
    they are read with ``escape='"'`` and ``multiLine`` (which makes each file
    one task; stage to Parquet early).  Values are read as text and cast, so
    nothing is inferred.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    try:
        if fmt == "parquet":
            raw = spark.read.parquet(path)
        else:
            raw = (
                spark.read.option("header", True)
                .option("escape", '"')
                .option("multiLine", multi_line)
                .option("mode", "FAILFAST")
                .csv(path)
            )
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"input not found: {path}") from err
        raise
    return conform(raw, schema, source=path)


def load_conversation_export(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every stored row of the conversation export, typed, unchanged."""
    return read_export(spark, table_path(root, CONVERSATION_EXPORT), CONVERSATION_EXPORT_SCHEMA, fmt)


def load_part_export(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every stored row of the conversation-part export, typed, unchanged."""
    return read_export(spark, table_path(root, PART_EXPORT), PART_EXPORT_SCHEMA, fmt)


def agent_roster(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """An admins table from literal ``(admin_id, first_name, team, is_active)`` rows."""
    return spark.createDataFrame(rows, ADMINS_SCHEMA)


def load_admins(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The admins table: one row per admin id."""
    return read_export(spark, table_path(root, ADMINS), ADMINS_SCHEMA, fmt)


# DuckDB statements of what the loaders return (load times as UTC wall-clock time).
LOAD_CONVERSATION_EXPORT_SQL = """
SELECT id, created_at, updated_at, waiting_since, snoozed_until, state, open, read, priority, assignee,
       conversation_rating, tags, _sdc_sequence, timezone('UTC', _sdc_batched_at) AS _sdc_batched_at
FROM conversation_exports
"""
LOAD_PART_EXPORT_SQL = """
SELECT id, conversation_id, created_at, updated_at, notified_at, conversation_created_at, part_group, author,
       assigned_to, _sdc_sequence, timezone('UTC', _sdc_batched_at) AS _sdc_batched_at
FROM conversation_part_exports
"""
TABLE_ROW_COUNTS_SQL = """
SELECT 'conversation_exports' AS table_name, count(*) AS n_rows FROM conversation_exports
UNION ALL SELECT 'conversation_part_exports', count(*) FROM conversation_part_exports
UNION ALL SELECT 'admins', count(*) FROM admins
"""


def read_export_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int = 16
) -> DataFrame:
    """Export batches landing as Parquet files in ``landing_dir``, read as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
