"""Study settings: the calendar, windows and names that define one comparison.

Every operator takes a :class:`StudySettings` (or uses :data:`DEFAULT_SETTINGS`), so the
library works for any region and period. The defaults describe the London study: taps of
2020 and 2021 are compared with 2019, and the mobility index is the transit-stations
measure of the Greater London report rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class BaselineWindow:
    """An inclusive range of baseline days that serves one cycle of the current period."""

    cycle: int
    first_day: dt.date
    last_day: dt.date


@dataclass(frozen=True)
class StudySettings:
    """Parameters of one baseline-matching study.

    current_after: current-period days are strictly after this day (no upper bound).
    first_cycle_year: current days in this year are cycle 1, every other year cycle 2.
    baseline_windows: inclusive 2019 windows, each tagged with the cycle it serves; windows
        of different cycles may overlap, so one baseline day can serve both cycles.
    outage_mode / exit_direction: a day on which ``outage_mode`` has rows but no
        ``exit_direction`` row is a collection outage and is removed from both periods.
    entry_direction: the direction compared with the mobility index.
    outage_modes: the modes reported by the outage check.
    region_pattern: regular expression a mobility row's ``sub_region_1`` must match.
    area_prefixes: prefixes removed anywhere from a mobility place name.
    dropped_areas: cleaned names that stand for the whole region, not an area.
    excluded_days: days left out of the distance scores (2020-12-23 pairs with Christmas Day).
    extreme_days_per_area: how many largest-change days each area nominates.
    calendar_first_day / calendar_last_day: span of the tap extracts.
    broadcast_row_limit: largest lookup or batch table broadcast to the tap rows.
    network_area: label of the network-wide totals while they are matched.
    """

    current_after: dt.date = _d("2020-02-14")
    first_cycle_year: int = 2020
    baseline_windows: tuple[BaselineWindow, ...] = (
        BaselineWindow(1, _d("2019-02-15"), _d("2019-04-19")),
        BaselineWindow(1, _d("2019-05-25"), _d("2019-12-31")),
        BaselineWindow(2, _d("2019-01-01"), _d("2019-08-31")),
    )
    outage_mode: str = "Bus"
    exit_direction: str = "Exit/Alighting"
    entry_direction: str = "Entry/Boarding"
    outage_modes: tuple[str, ...] = ("Bus", "Rail")
    region_pattern: str = "London"
    # Prefixes of place names in the mobility report, removed wherever they occur.
    area_prefixes: tuple[str, ...] = ("City of ", "London Borough of ", "Royal Borough of ")
    # Cleaned names that mean the whole region; '' is a blank place name.
    dropped_areas: tuple[str, ...] = ("London", "")
    transit_measure: str = "transit_stations"
    excluded_days: tuple[dt.date, ...] = (_d("2020-12-23"),)
    extreme_days_per_area: int = 10
    calendar_first_day: dt.date = _d("2018-05-01")
    calendar_last_day: dt.date = _d("2021-08-31")
    combined_series: str = "bus_rail"
    compared_modes: tuple[str, ...] = ("Bus", "Rail")
    broadcast_row_limit: int = field(default=2_000_000)
    network_area: str = "all areas"

    @property
    def cycles(self) -> tuple[int, ...]:
        return tuple(sorted({w.cycle for w in self.baseline_windows}))


DEFAULT_SETTINGS = StudySettings()
