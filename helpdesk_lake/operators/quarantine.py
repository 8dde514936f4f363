"""Export rows that would stop or spoil a refresh, and why."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.functions.parsing import parse_export_timestamp

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Columns that staging must be able to parse, and JSON columns, per export.
CONVERSATION_RULES = (("created_at", "updated_at"), ("assignee", "conversation_rating", "tags"))
PART_RULES = (("created_at", "updated_at", "conversation_created_at"), ("author",))


def is_one_json_value(text: Column) -> Column:
    """Whether a text is exactly one well-formed JSON value; NULL text gives NULL.

    Spark's reader stops at the end of the first value and forgives one cut short.
    Wrapped in an object and in an array, a text passes both only if it is a single
    whole value: whatever closes or continues the one wrapping breaks the other.
    """
    in_object = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")),
        "v string, _malformed string",
        {**STRICT_JSON, "columnNameOfCorruptRecord": "_malformed"},
    )
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    return F.when(text.isNotNull(), in_object["_malformed"].isNull() & in_array.isNotNull())


def add_reasons(raw: DataFrame, times: Sequence[str], json_columns: Sequence[str]) -> DataFrame:
    """Add ``reasons``: the rules that each stored row breaks, an empty list for a clean row."""
    unparsed = [F.col(c).isNotNull() & parse_export_timestamp(c, strict=False).isNull() for c in times]
    malformed = [~F.coalesce(is_one_json_value(F.col(c)), F.lit(True)) for c in json_columns]
    broken = {
        "null_id": F.col("id").isNull(),
        "bad_time": F.greatest(*unparsed),
        "bad_json": F.greatest(*malformed) if len(malformed) > 1 else malformed[0],
    }
    return raw.withColumn("reasons", F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()])))
