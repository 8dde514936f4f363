"""Each check passes on clean rows and fails on a bad one; the gate cannot be fooled."""

import pytest
from pyspark.sql import functions as F

from helpdesk_lake.operators import quality
from helpdesk_lake.operators.roster import support_agents
from helpdesk_lake.plans.models import SupportModels
from tests.builders import conversation, frames, part, ts

D = "2025-10-06"


def _report(spark, convs, parts, min_rows=1):
    from helpdesk_lake.config import SupportConfig

    c, p, a = frames(spark, convs, parts)
    cfg = SupportConfig(min_fact_rows=min_rows)
    m = SupportModels(c, p, a, cfg=cfg)
    return m, {r.test_name: r.failures for r in quality.quality_report(
        m.facts, m.staged_conversations, m.staged_parts, m.responses, m.support, m.admins, cfg).collect()}


def test_clean_rows_pass_every_check(spark):
    _m, rep = _report(spark, [conversation(1, ts(D, "09:00:00.000"))], [part(1, 1, ts(D, "09:01:00.000"))])
    assert len(rep) == 11 and set(rep.values()) == {0}


def test_bad_rows_fail_their_checks(spark):
    parts = [part(None, 1, ts(D, "09:01:00.000")), part(2, 1, ts(D, "08:00:00.000"), group="Close")]
    _m, rep = _report(spark, [conversation(1, ts(D, "09:00:00.000"))], parts, min_rows=5)
    assert rep["stg_parts.part_id is unique"] == 1  # the NULL id fails
    assert rep["closed_at >= conversation_created_at when set"] == 1
    assert rep["resolution_minutes >= 0"] == 1
    assert rep["fct_conversations has at least 5 rows"] == 1


def test_check_expressions(spark):
    df = spark.createDataFrame([(1, 0, None), (1, 7, 3), (None, 3, -1)], "k int, r int, v int")
    row = df.agg(
        quality.check_unique("k").alias("u"),
        quality.check_range("r", 1, 5).alias("rg"),
        quality.check_non_negative("v").alias("nn"),
        quality.check_min_rows(4).alias("mr"),
    ).first()
    assert (row.u, row.rg, row.nn, row.mr) == (2, 2, 1, 1)


def test_missing_support_member_is_reported(spark):
    c, p, admins = frames(spark)
    partial_roster = support_agents(admins).filter(F.col("admin_id") != "101")
    row = quality.check_expected_members(admins, partial_roster).first()
    assert row.failures == 1


def test_gate_fails_when_any_check_fails_even_if_the_sum_is_zero(spark):
    report = spark.createDataFrame([("a", 1), ("b", -1), ("c", 0)], "test_name string, failures bigint")
    gate = quality.quality_gate(report).first()
    assert (gate.n_tests, gate.total_failures, gate.passed) == (3, 0, False)
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gate(quality.quality_gate(report))
    ok = spark.createDataFrame([("a", 0)], "test_name string, failures bigint")
    assert quality.enforce_gate(quality.quality_gate(ok))["passed"] is True
