"""Helpdesk support analytics on Spark.

Turns raw helpdesk exports (conversations and the events inside them, exported
once per version) into deduplicated staged tables, conversation and agent-day
fact tables, weekly KPI / workload / topic / per-agent reports and data-quality
checks.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark built-ins, so the same code runs on a laptop or on a cluster.
"""

from helpdesk_lake.config import SupportConfig, DEFAULT_CONFIG

__all__ = ["SupportConfig", "DEFAULT_CONFIG"]
