"""Lazy view of the warehouse built from one folder of input tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dailywx.config import DEFAULT_WINDOW, Window
from dailywx.operators import daily, staging
from dailywx.sources.seeds import require_unique_seeds
from dailywx.sources.tables import Inputs


@dataclass
class Warehouse:
    """Staged tables and the daily mart as lazy DataFrames over ``folder``.

    Nothing is written; each property is a plan Spark optimises as a whole.
    Jobs that must persist results use ``dailywx.plans.build``.
    """

    spark: SparkSession
    folder: str
    window: Window = DEFAULT_WINDOW

    @cached_property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.folder)

    @cached_property
    def typed(self) -> DataFrame:
        return staging.typed_observations(self.inputs.observations())

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_observations(self.inputs.observations(), self.window)

    @cached_property
    def stations(self) -> DataFrame:
        return staging.stage_stations(self.inputs.raw_stations())

    @cached_property
    def inventory(self) -> DataFrame:
        return staging.stage_inventory(self.inputs.raw_inventory())

    @cached_property
    def countries(self) -> DataFrame:
        return staging.stage_countries(self.inputs.raw_countries())

    @cached_property
    def targets(self) -> DataFrame:
        return self.inputs.targets()

    @cached_property
    def elements(self) -> DataFrame:
        return self.inputs.elements()

    @cached_property
    def parts(self) -> daily.MartParts:
        require_unique_seeds(self.targets, self.elements)
        return daily.build_daily_mart(
            self.staged,
            self.inputs.raw_inventory(),
            self.inputs.raw_stations(),
            self.targets,
            self.elements,
            self.window,
        )

    @property
    def mart(self) -> DataFrame:
        return self.parts.mart

    @property
    def converted(self) -> DataFrame:
        return self.parts.converted

    @property
    def station_elements(self) -> DataFrame:
        return self.parts.station_elements

    def narratives_or_none(self) -> DataFrame | None:
        return self.inputs.narratives() if self.inputs.has("narratives") else None
