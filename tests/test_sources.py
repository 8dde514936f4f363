"""Readers: declared schemas, missing inputs and columns, and a CSV round trip."""

import os

import pytest

from helpdesk_lake.sources import exports
from helpdesk_lake.sources.calendar import calendar_days
from tests.builders import conversation, frames, ts


def test_missing_input_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        exports.load_conversation_export(spark, scratch)


def test_missing_declared_column_is_an_error(spark, scratch):
    c, _p, _a = frames(spark, [conversation(1, ts("2025-10-06", "09:00:00.000"))])
    c.drop("tags").write.parquet(os.path.join(scratch, "conversation_exports.parquet"))
    with pytest.raises(ValueError, match="tags"):
        exports.load_conversation_export(spark, scratch)


def test_csv_round_trip_keeps_quotes_newlines_and_json(spark, scratch):
    # Made-up remark with quotes, a comma, a newline and an emoji.
    remark = 'Pas "top",\nmerci \U0001F600'
    c, _p, _a = frames(spark, [
        conversation(1, ts("2025-10-06", "09:00:00.000"), rating=2, remark=remark, tags=["billing", "Billing "]),
        conversation(None, ts("2025-10-06", "09:00:00.000")),
    ])
    path = os.path.join(scratch, "conversation_exports.parquet")
    c.write.option("header", True).option("escape", '"').csv(path)
    back = exports.load_conversation_export(spark, scratch, fmt="csv")
    assert back.schema == exports.CONVERSATION_EXPORT_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, c.collect()), key=repr)


def test_loader_keeps_every_stored_row(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    df = exports.load_part_export(spark, root)
    assert df.schema == exports.PART_EXPORT_SCHEMA
    assert df.count() == spark.read.parquet(exports.table_path(root, "conversation_part_exports")).count()


def test_calendar_range(spark):
    rows = calendar_days(spark).collect()
    assert len(rows) == 2556
    assert rows[0].date_day.isoformat() == "2021-01-01" and rows[-1].date_day.isoformat() == "2027-12-31"


def test_csv_exports_build_the_same_facts(spark, data_root, scratch):
    from helpdesk_lake.plans.models import SupportModels

    root = os.path.join(data_root, "sf0.001")
    for name in (exports.CONVERSATION_EXPORT, exports.PART_EXPORT, exports.ADMINS):
        spark.read.parquet(exports.table_path(root, name)).write.option("header", True).option(
            "escape", '"'
        ).csv(exports.table_path(scratch, name))
    from_csv = SupportModels.from_root(spark, scratch, fmt="csv")
    from_parquet = SupportModels.from_root(spark, root)
    for model in ("staged_parts", "facts"):
        a = sorted(map(tuple, getattr(from_csv, model).collect()), key=repr)
        b = sorted(map(tuple, getattr(from_parquet, model).collect()), key=repr)
        assert a == b, model
