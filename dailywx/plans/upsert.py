"""Keep the daily mart current as observation rows arrive in batches.

The mart's values are maxima per station-day, and a maximum can be updated
from the old maximum and the new rows alone. So a batch never re-reads
earlier observations: its rows are staged, converted and pivoted into
partial station-day rows, and those are max-merged with earlier rows of the
same station-days. Replaying a batch, repeated rows and late corrections all
resolve the same way, so any split and order of the input gives the mart a
single full build would.

The mart is stored as such partial rows, which are merged when it is read
(``dailywx.sources.merging``). A batch therefore writes the rows of its own
station-days and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailywx.config import DEFAULT_WINDOW, Window
from dailywx.operators.daily import (
    KEY,
    attach_metadata,
    daily_pivot,
    metric_columns,
    observations_converted,
    pivot_elements,
    station_elements,
)
from dailywx.operators.staging import stage_inventory, stage_observations, stage_stations
from dailywx.sources.merging import LargestValues
from dailywx.sources.observations import RAW_OBSERVATION_SCHEMA
from dailywx.sources.seeds import require_unique_seeds


class DailyUpserter:
    """Upserts batches of raw observation rows into a stored daily mart.

    Metadata, seeds and the pivot elements are fixed when it is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        mart_path: str,
        raw_stations: DataFrame,
        raw_inventory: DataFrame,
        targets: DataFrame,
        elements: DataFrame,
        window: Window = DEFAULT_WINDOW,
        pivot: list[str] | None = None,
    ) -> None:
        require_unique_seeds(targets, elements)
        self.spark = spark
        self.window = window
        self.targets = targets
        self.elements = elements
        self.stations = stage_stations(raw_stations)
        pairs = station_elements(stage_inventory(raw_inventory), targets, elements, window)
        self.pivot = list(pivot) if pivot is not None else pivot_elements(pairs)
        self.metrics = metric_columns(self.pivot)
        schema = self.delta(spark.createDataFrame([], RAW_OBSERVATION_SCHEMA)).schema
        self.table = LargestValues(spark, mart_path, KEY, schema)

    def delta(self, raw_batch: DataFrame) -> DataFrame:
        """Mart rows computed from this batch's rows alone."""
        staged = stage_observations(raw_batch, self.window)
        converted = observations_converted(staged, self.targets, self.elements)
        return attach_metadata(daily_pivot(converted, self.pivot), self.targets, self.stations, self.metrics)

    def apply(self, raw_batch: DataFrame) -> DataFrame:
        """Upsert one batch; return the merged rows of the station-days it touched."""
        return self.table.read(only=self.table.put(self.delta(raw_batch)))

    def mart(self) -> DataFrame:
        """The stored mart in mart column order."""
        return self.table.read()
