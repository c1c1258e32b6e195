"""Run parameters and file layouts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def _as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Window:
    """Inclusive range of observation days a build covers."""

    start: str | dt.date = "2022-04-01"
    end: str | dt.date = "2024-03-31"

    @property
    def start_date(self) -> dt.date:
        return _as_date(self.start)

    @property
    def end_date(self) -> dt.date:
        return _as_date(self.end)

    def __post_init__(self) -> None:
        if self.start_date > self.end_date:
            raise ValueError(f"window start {self.start} is after its end {self.end}")


DEFAULT_WINDOW = Window()


# Fixed-width layouts of the station metadata files: (column, first, last)
# with 1-based inclusive character positions.
STATION_LAYOUT = (
    ("station_id", 1, 11),
    ("latitude", 13, 20),
    ("longitude", 22, 30),
    ("elevation", 32, 37),
    ("state", 39, 40),
    ("station_name", 42, 71),
    ("gsn_flag", 73, 75),
    ("hcn_crn_flag", 77, 79),
    ("wmo_id", 81, 85),
)
INVENTORY_LAYOUT = (
    ("station_id", 1, 11),
    ("latitude", 13, 20),
    ("longitude", 22, 30),
    ("element", 32, 35),
    ("first_year", 37, 40),
    ("last_year", 42, 45),
)
COUNTRY_LAYOUT = (
    ("country_code", 1, 2),
    ("country_name", 4, 64),
)

# Columns of the headerless per-station observation CSV files, in file order.
OBSERVATION_COLUMNS = (
    "station_id",
    "observation_date",
    "element",
    "value",
    "m_flag",
    "q_flag",
    "s_flag",
    "observation_time",
)

# Raw value that means "not measured", and the elevation that means "unknown".
MISSING_VALUE = -9999
MISSING_ELEVATION = -999.9

# Keys every prompt record keeps, in mart column order.
METADATA_COLUMNS = (
    "city",
    "station_name",
    "latitude",
    "longitude",
    "elevation_m",
    "station_id",
    "obs_date",
)


@dataclass(frozen=True)
class GenerationSettings:
    """Settings of a narrative generation run.

    ``batch_size`` records go into one request; ``pause_seconds`` separates
    requests of one worker and ``retry_wait_seconds`` follows a failed call,
    which is retried at most ``max_retries`` times before its batch is left
    pending. ``max_concurrency`` caps parallel callers, and a run stops with a
    failure after ``max_stalled_passes`` passes in a row that insert nothing;
    ``max_passes`` optionally stops it earlier.
    ``row_budget`` optionally caps how many pending rows one run sends, for
    daily request quotas. A model gets its prompts in waves of at most
    ``max_concurrency * calls_per_task``, so a lost task repeats few calls, and
    every wave's replies are stored before the next wave starts. In long runs
    without ``pause_seconds``, later waves grow to a tenth of the calls made.
    """

    model_name: str = "template"
    batch_size: int = 25
    pause_seconds: float = 5.0
    retry_wait_seconds: float = 30.0
    max_retries: int = 2
    max_concurrency: int = 4
    calls_per_task: int = 20
    max_stalled_passes: int = 3
    max_passes: int | None = None
    row_budget: int | None = None
