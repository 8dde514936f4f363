"""The support models built from the three inputs, each defined once and reused."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from helpdesk_lake.config import DEFAULT_CONFIG, SupportConfig
from helpdesk_lake.operators import agents, conversations, roster, staging
from helpdesk_lake.session import use_utc
from helpdesk_lake.sources.calendar import calendar_days
from helpdesk_lake.sources.exports import load_admins, load_conversation_export, load_part_export


class SupportModels:
    """Lazily built models over raw conversations, raw parts and admins.

    Each property is a DataFrame plan; nothing runs until an action.  The
    full refresh writes the shared ones and rebuilds this object over the
    stored tables, so reports read materialised facts.
    """

    def __init__(
        self,
        raw_conversations: DataFrame,
        raw_parts: DataFrame,
        admins: DataFrame,
        cfg: SupportConfig = DEFAULT_CONFIG,
        grid_start: dt.date | None = None,
        as_of: dt.date | None = None,
    ) -> None:
        self.raw_conversations = raw_conversations
        self.raw_parts = raw_parts
        self.admins = admins
        self.cfg = cfg
        self.grid_start = grid_start or cfg.grid_start
        self.as_of = as_of or cfg.as_of
        self.spark: SparkSession = raw_conversations.sparkSession

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, fmt: str = "parquet", **kw) -> "SupportModels":
        use_utc(spark)
        return cls(
            load_conversation_export(spark, root, fmt),
            load_part_export(spark, root, fmt),
            load_admins(spark, root, fmt),
            **kw,
        )

    def with_tables(self, **tables: DataFrame) -> "SupportModels":
        """A copy whose named models are replaced, e.g. by tables read back from storage."""
        other = SupportModels(
            self.raw_conversations, self.raw_parts, self.admins, self.cfg, self.grid_start, self.as_of
        )
        unknown = set(tables) - {n for n, v in vars(SupportModels).items() if isinstance(v, cached_property)}
        if unknown:
            raise ValueError(f"not a model: {', '.join(sorted(unknown))}")
        other.__dict__.update(tables)
        return other

    @cached_property
    def staged_conversations(self) -> DataFrame:
        return staging.stage_conversations(self.raw_conversations)

    @cached_property
    def staged_parts(self) -> DataFrame:
        return staging.stage_parts(self.raw_parts)

    @cached_property
    def support(self) -> DataFrame:
        return roster.support_agents(self.admins, self.cfg.support_team)

    @cached_property
    def messages(self) -> DataFrame:
        return conversations.admin_messages(self.staged_parts)

    @cached_property
    def responses(self) -> DataFrame:
        return conversations.first_response(self.staged_conversations, self.staged_parts, self.cfg)

    @cached_property
    def assignments(self) -> DataFrame:
        return conversations.assignment_summary(self.staged_parts, self.support)

    @cached_property
    def rollup(self) -> DataFrame:
        """Per-conversation aggregate of the events, shared by facts and assignments."""
        return conversations.conversation_part_rollup(self.staged_parts, self.support)

    @cached_property
    def facts(self) -> DataFrame:
        return conversations.facts_from_rollup(self.staged_conversations, self.rollup, self.cfg)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar_days(self.spark, self.cfg.calendar_start, self.cfg.calendar_end)

    @cached_property
    def spine(self) -> DataFrame:
        return agents.agent_day_spine(self.support, self.grid_start, self.as_of, self.cfg)

    @cached_property
    def agent_days(self) -> DataFrame:
        # The fact table carries the first-response columns, so it stands in for
        # the first-response model and the events are aggregated only once.
        return agents.agent_daily_activity(self.spine, self.messages, self.facts, self.facts)
