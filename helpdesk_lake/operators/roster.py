"""The support-team roster taken from the admins table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.config import DEFAULT_CONFIG


def support_agents(admins: DataFrame, team: str = DEFAULT_CONFIG.support_team) -> DataFrame:
    """Admins whose team is exactly ``team`` (case and spaces count), active or not."""
    return admins.filter(F.col("team") == F.lit(team)).select(
        "admin_id", "first_name", "team", "is_active"
    )
