"""Runnable jobs: each takes a Spark session and the folder holding the landed
tables (``conversation_exports``, ``conversation_part_exports``, ``admins``)
and returns the job's result as a DataFrame.

Jobs that store tables write them below the shared folder named by
``spark.checkpoint.dir``, in a fresh sub-folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from helpdesk_lake.operators import agents, approx, audit, conversations, customers, forecast, quality, reports, restatement, risk, sequences, themes
from helpdesk_lake.plans import publish
from helpdesk_lake.plans.marts import build_support_marts as _build_support_marts
from helpdesk_lake.plans.models import SupportModels
from helpdesk_lake.plans.notebook import notebook_analysis_run as _notebook_analysis_run
from helpdesk_lake.session import shared_work_dir, use_utc
from helpdesk_lake.sources import exports
from helpdesk_lake.sources.calendar import calendar_days as _calendar_days
from helpdesk_lake.sources.tables import read_table, stored, write_table


def _models(spark: SparkSession, data_dir: str) -> SupportModels:
    return SupportModels.from_root(spark, data_dir)


def _run_dir(spark: SparkSession, job: str) -> str:
    return f"{shared_work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def _with_stored_facts(spark: SparkSession, m: SupportModels, job: str) -> SupportModels:
    """The models over staged events and facts that are computed once and stored."""
    m = m.with_tables(staged_parts=stored(m.staged_parts, job))
    return m.with_tables(staged_parts=m.staged_parts, facts=stored(m.facts, job))


# Loading and staging -------------------------------------------------------

def load_conversation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored conversation-export row with its declared types."""
    use_utc(spark)
    return exports.load_conversation_export(spark, data_dir)


def load_part_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored part-export row with its declared types."""
    use_utc(spark)
    return exports.load_part_export(spark, data_dir)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three loaded inputs."""
    m = _models(spark, data_dir)
    return quality.table_row_counts(
        {
            exports.CONVERSATION_EXPORT: m.raw_conversations,
            exports.PART_EXPORT: m.raw_parts,
            exports.ADMINS: m.admins,
        }
    )


def stage_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each conversation, typed: UTC times, assignee, rating and tags."""
    return _models(spark, data_dir).staged_conversations


def stage_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each event, typed: UTC times, author, assignment target and kind flags."""
    return _models(spark, data_dir).staged_parts


def export_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: stored rows, NULL ids, exact repeats, distinct ids and superseded versions."""
    m = _models(spark, data_dir)
    return audit.export_version_audit(m.raw_conversations, m.raw_parts)


def lenient_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leniently parsed time column: kept versions with text, and those that did not parse."""
    m = _models(spark, data_dir)
    return audit.lenient_parse_failures(m.raw_conversations, m.raw_parts)


# Conversation models -------------------------------------------------------

def admin_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human admin messages with send-time calendar fields (ISO week, weekday, hour)."""
    return _models(spark, data_dir).messages


def first_agent_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and author of the earliest human admin message per conversation."""
    return conversations.first_agent_reply(_models(spark, data_dir).staged_parts)


def message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admin, customer and total messages per conversation."""
    return conversations.message_counts(_models(spark, data_dir).staged_parts)


def last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and author of the latest close per conversation, even after a reopen."""
    return conversations.last_close(_models(spark, data_dir).staged_parts)


def first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """First response time per conversation, with outbound detection, band and SLA flag."""
    return _models(spark, data_dir).responses


def assignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment history per conversation and whether the support team ever held it."""
    return _models(spark, data_dir).assignments


def conversation_facts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the fact table, store it for other tools below ``root``, and return the stored table.

    Without ``root`` it goes to a fresh folder, which is printed.
    """
    root = root or _run_dir(spark, "conversation_facts")
    print(f"tables: {root}")
    write_table(_models(spark, data_dir).facts, root, "marts", "fct_conversations")
    return read_table(spark, root, "marts", "fct_conversations")


def scoped_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table limited to the support scope, as the dashboard filters it."""
    return reports.scoped_facts(_models(spark, data_dir).facts)


def reply_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wait of a customer for a human reply, answered or not."""
    return sequences.reply_waits(_models(spark, data_dir).staged_parts)


def assignee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who held each conversation, from when to when, and the messages they sent meanwhile."""
    m = _models(spark, data_dir)
    columns = ("part_id", "conversation_id", "created_at", "author_id", "is_message", "is_admin", "is_assignment", "assigned_to_id", "assigned_to_type")
    parts = m.staged_parts.filter("is_assignment OR is_message").select(*columns)
    m = m.with_tables(staged_parts=stored(parts, "assignee_history"))
    return sequences.assignee_history(m.staged_parts, m.messages)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: conversations opened, rated and rated badly, and when the first and last began."""
    m = _models(spark, data_dir)
    return customers.customer_history(customers.conversations_with_customer(m.raw_conversations, m.staged_parts))


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations whose customer had written before, with the time since and whether the topic is the same."""
    m = _models(spark, data_dir)
    return customers.repeat_contacts(customers.conversations_with_customer(m.raw_conversations, m.staged_parts))


def resolution_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each closed support conversation waited for the team, for the customer, snoozed and closed."""
    m = _with_stored_facts(spark, _models(spark, data_dir), "resolution_time_split")
    return sequences.resolution_time_split(m.facts, m.staged_parts)


def orphan_parts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose conversation is missing, and events without a conversation id."""
    m = _models(spark, data_dir)
    return audit.orphan_parts_check(m.staged_conversations, m.staged_parts)


def unknown_admin_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admin ids seen in the exports but missing from the admins table, with their activity."""
    m = _models(spark, data_dir)
    return audit.unknown_admin_ids(m.staged_conversations, m.staged_parts, m.admins)


# Agents ----------------------------------------------------------------------

def support_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The support-team dimension: admins whose team is exactly the support team."""
    return _models(spark, data_dir).support


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension (fixed range; it does not read the landed tables)."""
    use_utc(spark)
    return _calendar_days(spark)


def agent_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active support agent times every day of the reporting grid."""
    return _models(spark, data_dir).spine


def daily_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct conversations per admin and send date."""
    return agents.daily_messages(_models(spark, data_dir).messages)


def daily_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """First replies per responder and reply date: count, mean and median FRT, SLA share."""
    return agents.daily_first_response(_models(spark, data_dir).responses)


def daily_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per rated teammate and rating date: count, mean and share positive."""
    return agents.daily_csat(_models(spark, data_dir).facts)


def agent_daily_activity(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the agent-by-day fact, store it for other tools below ``root``, and return the stored table.

    Without ``root`` it goes to a fresh folder, which is printed.
    """
    root = root or _run_dir(spark, "agent_daily_activity")
    print(f"tables: {root}")
    write_table(_models(spark, data_dir).agent_days, root, "marts", "fct_agent_daily_activity")
    return read_table(spark, root, "marts", "fct_agent_daily_activity")


def agent_open_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open conversations that each support agent holds, day by day: most at once, mean and at the day's end."""
    m = _with_stored_facts(spark, _models(spark, data_dir), "agent_open_load")
    return sequences.agent_open_load(m.facts, m.staged_parts, m.support)


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per support first name: first replies, median FRT, SLA share, ratings and CSAT shares."""
    m = _models(spark, data_dir)
    return agents.agent_scorecard(m.facts, m.support)


def agent_scorecard_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent scorecard per admin id, so namesakes stay apart."""
    m = _models(spark, data_dir)
    return agents.agent_scorecard(m.facts, m.support, by="admin_id")


def agent_scorecard_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent scorecard with its percentages graded good, warning or bad."""
    m = _models(spark, data_dir)
    return agents.agent_scorecard_status(agents.agent_scorecard(m.facts, m.support))


def agent_message_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per support first name: distinct conversations messaged and messages sent."""
    m = _models(spark, data_dir)
    return agents.agent_message_coverage(m.messages, m.support)


def agent_workload_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each support agent's share of the conversations the team messaged."""
    m = _models(spark, data_dir)
    return agents.agent_workload_share(agents.agent_message_coverage(m.messages, m.support))


def agent_weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-responder figures per support agent and creation week."""
    m = _models(spark, data_dir)
    return agents.agent_weekly_scorecard(m.facts, m.support)


# Reports ---------------------------------------------------------------------

def frt_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exports to the support-scope first-response-time distribution, end to end."""
    return reports.frt_distribution(_models(spark, data_dir).facts)


def frt_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-response distribution without display labels: band, conversations and share."""
    return frt_distribution(spark, data_dir).select("frt_bucket", "nb_conversations", "pct")


def frt_distribution_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-response band distribution per creation week in support scope."""
    return reports.frt_distribution_weekly(_models(spark, data_dir).facts)


def weekly_kpi_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI banner for the latest support week and the week before."""
    return reports.weekly_kpi_banner(_models(spark, data_dir).facts)


def weekly_kpi_banner_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI banner over inbound conversations, with whole-minute resolution."""
    return reports.weekly_kpi_banner(_models(spark, data_dir).facts, inbound=True)


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly volume, SLA share, CSAT positive among rated, and median FRT."""
    return reports.weekly_trend(_models(spark, data_dir).facts)


def weekly_trend_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly trend over inbound conversations, without the median."""
    return reports.weekly_trend(_models(spark, data_dir).facts, inbound=True)


def sla_breach_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose SLA share falls below the 70 percent target."""
    return reports.sla_breach_weeks(reports.weekly_trend(_models(spark, data_dir).facts))


def resolution_time_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed conversations and median resolution minutes per creation week."""
    return reports.resolution_time_weekly(_models(spark, data_dir).facts)


def reopen_rate_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support conversations closed and then reopened, per creation week."""
    m = _models(spark, data_dir)
    return reports.reopen_rate_weekly(m.facts, m.staged_parts)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support conversations created, closed, reopened and still open at the end of each day."""
    m = _with_stored_facts(spark, _models(spark, data_dir), "daily_backlog")
    return sequences.daily_backlog(m.facts, m.staged_parts)


def monday_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's figures moved after they were reported on the following Monday."""
    m = _models(spark, data_dir)
    reported = restatement.facts_as_reported(m.raw_conversations, m.raw_parts, m.support, m.cfg)
    return restatement.report_restatement(reported, m.facts)


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support conversations opened per weekday and hour over the last 28 days of data."""
    return reports.activity_heatmap(_models(spark, data_dir).facts)


def activity_heatmap_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support conversations opened per weekday and hour over all data."""
    return reports.activity_heatmap(_models(spark, data_dir).facts, last_days=None)


def heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time heatmap as seven weekday rows by 24 hour columns, zero-filled."""
    facts = _models(spark, data_dir).facts
    return reports.heatmap_matrix(reports.activity_heatmap(facts, last_days=None))


def peak_load_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest weekday and six-hour slot by support conversations opened."""
    return reports.peak_load_slot(_models(spark, data_dir).facts)


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most frequent tag names on support conversations."""
    return reports.top_tags(_models(spark, data_dir).facts, k=15)


def top_tags_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent tag names on support conversations."""
    return reports.top_tags(_models(spark, data_dir).facts, k=10)


def tag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of the billing tag and their share of all support conversations."""
    return reports.tag_share(_models(spark, data_dir).facts)


def tag_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences per creation week, for topic trends."""
    return reports.tag_weekly_volume(_models(spark, data_dir).facts)


def tag_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: occurrences, rated occurrences, mean rating and share positive."""
    return reports.tag_csat(_models(spark, data_dir).facts)


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound support conversations per weekday: volume, SLA and CSAT shares, French labels."""
    return reports.weekday_performance(_models(spark, data_dir).facts)


def csat_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many inbound support conversations were rated, and the share."""
    return reports.csat_response_rate(_models(spark, data_dir).facts)


def csat_response_by_frt_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating response rate per first-response band, to expose non-response bias."""
    return reports.csat_response_by_frt_band(_models(spark, data_dir).facts)


def csat_by_frt_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated inbound conversations per band: count, mean rating, positive/negative/neutral shares."""
    return reports.csat_by_frt_band(_models(spark, data_dir).facts)


def frt_csat_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of first-response minutes and rating on rated inbound conversations."""
    return reports.frt_csat_correlation(_models(spark, data_dir).facts)


def worst_rated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest conversations rated 1, in any scope, for team debriefs."""
    return reports.worst_rated_conversations(_models(spark, data_dir).facts)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row headline: conversations, rated share, median FRT and SLA share."""
    return reports.headline_kpis(_models(spark, data_dir).facts)


def csat_remarks_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated support conversations with a written remark, newest rating first."""
    return reports.csat_remarks_feed(_models(spark, data_dir).facts)


def csat_weighted_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly positive rating share, corrected for slowly answered customers rating less often."""
    return reports.csat_weighted_weekly(_models(spark, data_dir).facts)


def negative_csat_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every open support conversation with its risk of a negative rating, from response time, tags and history."""
    m = _with_stored_facts(spark, _models(spark, data_dir), "negative_csat_risk")
    customer_of = customers.conversations_with_customer(m.raw_conversations, m.staged_parts).select("conversation_id", "customer_id")
    return risk.negative_csat_risk(stored(risk.with_signs(m.facts, customer_of), "negative_csat_risk"))


def weekly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support conversations expected in each of the next thirteen weeks, with a range from past errors."""
    return forecast.weekly_volume_forecast(_models(spark, data_dir).facts)


def kpi_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Support KPIs by week, agent, topic and every combination, stored as ``<root>/dashboard/support_kpis``.

    ``root`` is ``published`` in the shared work folder unless given; every run replaces the table.
    """
    root = root or f"{shared_work_dir(spark)}/published"
    # Computed aside first: a run that fails on the way leaves the stored table as it was.
    figures = stored(reports.kpi_cube(_models(spark, data_dir).facts), "kpi_store")
    write_table(figures, root, publish.DASHBOARD_LAYER, "support_kpis")
    return read_table(spark, root, publish.DASHBOARD_LAYER, "support_kpis")


def remark_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written remarks sorted into bugs, usage questions and feature requests."""
    return themes.remark_themes(_models(spark, data_dir).facts)


# Approximate aggregates ----------------------------------------------------

def approx_weekly_frt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based weekly median and 90th percentile of FRT minutes."""
    return approx.approx_weekly_frt_quantiles(_models(spark, data_dir).facts)


def approx_daily_conversations_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact messages and an HLL estimate of conversations per admin and day."""
    return approx.approx_daily_conversations_touched(_models(spark, data_dir).messages)


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags above one percent of occurrences, from a frequent-items sketch."""
    return approx.approx_top_tags(_models(spark, data_dir).facts)


# Checks and the full refresh -------------------------------------------------

def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven data checks as failure counts, where zero passes."""
    m = _models(spark, data_dir)
    root = _run_dir(spark, "quality_report")
    for df, name in ((m.staged_conversations, "stg_conversations"), (m.staged_parts, "stg_parts")):
        write_table(df, root, "staging", name)
    checked = m.with_tables(
        staged_conversations=read_table(spark, root, "staging", "stg_conversations"),
        staged_parts=read_table(spark, root, "staging", "stg_parts"),
    )
    return quality.quality_report(
        checked.facts, checked.staged_conversations, checked.staged_parts, checked.responses, m.support, m.admins, m.cfg
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row outcome of the checks: how many ran, total failures, whether all passed."""
    return quality.quality_gate(quality_report(spark, data_dir))


def build_support_marts(spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Full refresh into ``root``, or into a fresh folder, which is printed.

    Checks are reported; with ``strict`` a failing check raises after the tables
    are written.  The landed exports carry NULL event ids by design, which the
    uniqueness check reports, so a strict run on them fails.
    """
    root = root or _run_dir(spark, "support_marts")
    print(f"tables: {root}")
    m = _models(spark, data_dir)
    return _build_support_marts(
        m.raw_conversations,
        m.raw_parts,
        m.admins,
        root,
        strict=strict,
        show_reports=True,
    )


def publish_dashboard(spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Refresh and check the marts, publish the six dashboard views below ``root``, and return their numbers.

    ``root`` is ``published`` in the shared work folder unless given; every run replaces its tables.
    """
    m = _models(spark, data_dir)
    root = root or f"{shared_work_dir(spark)}/published"
    return publish.publish_dashboard(m.raw_conversations, m.raw_parts, m.admins, root, m.cfg, strict)


def quarantine_bad_exports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Set aside export rows that would stop or spoil a refresh; store them and the clean rest below ``root``."""
    m = _models(spark, data_dir)
    root = root or _run_dir(spark, "quarantine")
    print(f"tables: {root}")
    return publish.quarantine_bad_exports(m.raw_conversations, m.raw_parts, root)


def notebook_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook run into a fresh folder: tables, checks reported, every view stored."""
    m = _models(spark, data_dir)
    return _notebook_analysis_run(
        m.raw_conversations, m.raw_parts, m.admins, _run_dir(spark, "notebook_analysis_run")
    )
