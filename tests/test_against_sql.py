"""The loaders and the calendar match their DuckDB statements at sf0.01 and on the odd tables."""

import os

import pytest

from helpdesk_lake.plans import jobs
from helpdesk_lake.sources import calendar, exports
from tests.compare import diff, duck_connection

CASES = {
    "load_conversation_export": (jobs.load_conversation_export, exports.LOAD_CONVERSATION_EXPORT_SQL),
    "load_part_export": (jobs.load_part_export, exports.LOAD_PART_EXPORT_SQL),
    "table_row_counts": (jobs.table_row_counts, exports.TABLE_ROW_COUNTS_SQL),
    "calendar_days": (jobs.calendar_days, calendar.CALENDAR_DAYS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck_connection(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, dataset, name):
    path, con = dataset
    job, sql = CASES[name]
    assert diff(job(spark, path), con, sql) is None
