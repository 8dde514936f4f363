"""The full refresh, reruns, strict mode and plan shape."""

import os

import pytest

from helpdesk_lake.operators.quality import QualityGateError
from helpdesk_lake.plans import jobs
from helpdesk_lake.plans.marts import MART_LAYOUT, build_support_marts
from helpdesk_lake.plans.models import SupportModels
from helpdesk_lake.sources.tables import read_table
from tests.plans import plan_text


def test_full_refresh_writes_nine_tables_and_reruns_identically(spark, data_root, scratch):
    m = SupportModels.from_root(spark, os.path.join(data_root, "sf0.01"))
    first = {r.table_name: r.n_rows for r in build_support_marts(
        m.raw_conversations, m.raw_parts, m.admins, scratch, strict=False, show_reports=False).collect()}
    assert set(first) == {name for _layer, name in MART_LAYOUT}
    facts_1 = sorted(map(tuple, read_table(spark, scratch, "marts", "fct_conversations").collect()), key=repr)
    second = {r.table_name: r.n_rows for r in build_support_marts(
        m.raw_conversations, m.raw_parts, m.admins, scratch, strict=False, show_reports=False).collect()}
    assert first == second
    facts_2 = sorted(map(tuple, read_table(spark, scratch, "marts", "fct_conversations").collect()), key=repr)
    assert facts_1 == facts_2
    assert first["fct_conversations"] == first["stg_conversations"]
    assert first["int_conversation_first_response"] == first["stg_conversations"]


def test_strict_refresh_fails_after_writing(spark, data_root, scratch):
    # The smallest tables have under 1,000 conversations and a NULL event id, so checks fail.
    m = SupportModels.from_root(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(QualityGateError):
        build_support_marts(m.raw_conversations, m.raw_parts, m.admins, scratch, strict=True, show_reports=False)
    assert read_table(spark, scratch, "marts", "fct_conversations").count() > 0
    assert read_table(spark, scratch, "checks", "quality_report").count() == 11


def test_fact_plan_has_no_python_and_no_cartesian_product(spark, data_root):
    plan = plan_text(spark, SupportModels.from_root(spark, os.path.join(data_root, "sf0.01")).facts)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "WindowGroupLimit" in plan  # version dedupe keeps one row per key before the shuffle


def test_scan_prunes_columns_for_narrow_reports(spark, data_root):
    plan = plan_text(spark, jobs.top_tags(spark, os.path.join(data_root, "sf0.01")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("waiting_since" in s for s in scans if "conversation_rating" not in s)


def test_notebook_run_stores_every_view(spark, data_root, scratch):
    from helpdesk_lake.plans.notebook import notebook_analysis_run

    data = os.path.join(data_root, "sf0.01")
    m = SupportModels.from_root(spark, data)
    counts = {r.view_name: r.n_rows for r in notebook_analysis_run(
        m.raw_conversations, m.raw_parts, m.admins, scratch).collect()}
    assert counts["quality_report"] == 11 and counts["heatmap_matrix"] == 7 and counts["top_tags_10"] == 10
    stored = sorted(map(tuple, read_table(spark, scratch, "views", "frt_distribution").collect()))
    direct = sorted(map(tuple, jobs.frt_distribution(spark, data).collect()))
    assert stored == direct


def test_event_rollup_combines_map_side(spark, data_root):
    plan = plan_text(spark, SupportModels.from_root(spark, os.path.join(data_root, "sf0.01")).facts)
    # Partial aggregates run before the exchange on conversation_id, so a conversation holding a
    # large share of all events is reduced in every task before it is shuffled.
    assert "partial_min" in plan and "partial_count" in plan
    assert "Partial" in plan  # the version dedupe keeps one row per id in each task


def test_a_conversation_with_a_third_of_all_events(spark):
    from tests.builders import conversation, frames, part, ts

    convs = [conversation(i, ts("2025-10-06", "09:00:00.000")) for i in range(1, 21)]
    parts = [part(1000 + n, 1, ts("2025-10-06", f"10:{n % 60:02d}:00.000"), author_type="user", author_id="u")
             for n in range(60)]
    parts += [part(2000 + i, i, ts("2025-10-06", "09:05:00.000")) for i in range(1, 21) for _ in range(1)]
    parts += [part(3000 + n, 2 + n % 19, ts("2025-10-06", "11:00:00.000"), author_type="user", author_id="v")
              for n in range(100)]
    c, p, a = frames(spark, convs, parts)
    facts = {r.conversation_id: r for r in SupportModels(c, p, a).facts.collect()}
    assert facts[1].nb_customer_messages == 60 and facts[1].frt_seconds == 300
    assert sum(r.nb_messages_total for r in facts.values()) == 180
