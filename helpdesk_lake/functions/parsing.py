"""Parsing of the export's text cells into typed columns.

All helpers return Spark ``Column`` expressions built from built-ins, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of export times once the trailing " Z" is dropped.
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# ISO time with a numeric UTC offset written as +hh, +hhmm or +hh:mm.
OFFSET_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[xxx][xx][x]"
OFFSET_SUFFIX_PATTERN = r"[+-][0-9]{2}(:?[0-9]{2})?$"

AUTHOR_SCHEMA = "id string, type string"
RATING_SCHEMA = "rating string, remark string, created_at string, teammate struct<id: string>"
TAGS_SCHEMA = "array<struct<name: string>>"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_export_timestamp(col: Column | str, strict: bool = True, name: str = "value") -> Column:
    """Parse ``2025-10-06 09:00:05.123 Z`` as a UTC timestamp.

    Lenient parsing gives NULL for text that does not parse (``n/a``, empty,
    impossible dates).  Strict parsing makes the job fail on such text; NULL
    input stays NULL in both modes.  For wide projections prefer parsing
    leniently into a column and applying :func:`require_parsed` to it, so
    each text is parsed once.
    """
    src = _as_column(col)
    parsed = F.try_to_timestamp(F.replace(src, F.lit(" Z"), F.lit("")), F.lit(EXPORT_TIME_FORMAT))
    if not strict:
        return parsed
    return require_parsed(parsed, src, name)


def require_parsed(parsed: Column, src: Column, name: str = "value") -> Column:
    """``parsed``, failing the job where non-NULL source text gave no value."""
    return F.when(
        src.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {name} time text: "), src)),
    ).otherwise(parsed)


def parse_offset_timestamp(col: Column | str) -> Column:
    """Leniently parse an ISO time carrying a numeric UTC offset.

    ``+hh``, ``+hhmm`` and ``+hh:mm`` are applied; ``Z``, a missing offset or
    bad text give NULL.
    """
    src = _as_column(col)
    return F.when(
        src.rlike(OFFSET_SUFFIX_PATTERN),
        F.try_to_timestamp(src, F.lit(OFFSET_TIME_FORMAT)),
    )


def extract_actor(col: Column | str) -> Column:
    """``{"type": ..., "id": ...}`` JSON text as a struct of string ``id`` and ``type``."""
    return F.from_json(_as_column(col), AUTHOR_SCHEMA)


def extract_rating(col: Column | str) -> Column:
    """Rating JSON as a struct: ``rating`` (int), ``remark``, ``created_at``, ``teammate_id``.

    A rating written ``4`` or ``4.0`` gives 4; null or non-numeric text gives
    NULL.  The remark is kept verbatim.
    """
    parsed = F.from_json(_as_column(col), RATING_SCHEMA)
    rating_num = parsed["rating"].try_cast("double")
    return F.struct(
        F.round(rating_num, 0).try_cast("int").alias("rating"),
        parsed["remark"].alias("remark"),
        parse_offset_timestamp(parsed["created_at"]).alias("created_at"),
        parsed["created_at"].alias("created_at_text"),
        parsed["teammate"]["id"].alias("teammate_id"),
    )


def extract_tag_names(col: Column | str) -> Column:
    """JSON array of tag objects to the array of their names.

    Order and repeats are kept, a missing name is a NULL element, ``[]`` is an
    empty array and NULL stays NULL.
    """
    return F.from_json(_as_column(col), TAGS_SCHEMA)["name"]


def extract_dict_field(col: Column | str, key: str) -> Column:
    """Single-quoted value of ``key`` in Python-dict text such as ``{'id': '61'}``.

    ``None``, double-quoted JSON or no match give NULL.
    """
    pattern = f"'{key}':\\s*'([^']+)'"
    return F.nullif(F.regexp_extract(_as_column(col), pattern, 1), F.lit(""))
