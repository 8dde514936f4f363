"""Business constants of the support analytics, gathered in one frozen config."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class SupportConfig:
    """What the analytics hard-code: SLA, band edges, thresholds and date ranges.

    ``support_team`` is the exact ``team`` value of the admins table that marks
    the support team.  ``grid_start`` / ``as_of`` bound the agent-by-day grid.
    """

    support_team: str = "Support"
    sla_seconds: int = 300
    # Upper bounds (exclusive, seconds) of the first-response bands, fastest first.
    frt_band_edges: tuple[tuple[str, int], ...] = (
        ("under_1_min", 60),
        ("under_5_min", 300),
        ("under_30_min", 1800),
        ("under_2_hours", 7200),
        ("under_1_day", 86400),
    )
    slowest_band: str = "over_1_day"
    no_reply_band: str = "no_admin_reply"
    outbound_band: str = "outbound"
    csat_positive_min: int = 4
    csat_negative_max: int = 2
    calendar_start: dt.date = dt.date(2021, 1, 1)
    calendar_end: dt.date = dt.date(2027, 12, 31)
    grid_start: dt.date = dt.date(2025, 9, 1)
    as_of: dt.date = dt.date(2026, 1, 4)
    min_fact_rows: int = 1000
    kpi_good: float = 70.0
    kpi_warning: float = 50.0
    heatmap_days: int = 28
    # Display labels of the first-response bands, in report order.
    frt_band_labels: tuple[tuple[str, str], ...] = field(
        default=(
            ("under_1_min", "<1min"),
            ("under_5_min", "1-5min"),
            ("under_30_min", "5-30min"),
            ("under_2_hours", "30min-2h"),
            ("under_1_day", "2-24h"),
            ("over_1_day", ">24h"),
            ("no_admin_reply", "sans rép."),
            ("outbound", "outbound"),
        )
    )

    @property
    def band_order(self) -> list[str]:
        return [name for name, _ in self.frt_band_labels]


DEFAULT_CONFIG = SupportConfig()

# French weekday labels used by the weekday report, Monday first.
FRENCH_DAY_NAMES = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")
# Short French weekday labels used by the heatmap matrix, Monday first.
FRENCH_DAY_ABBREVIATIONS = ("Lun", "Mar", "Mer", "Jeu", "Ven", "Sam", "Dim")
