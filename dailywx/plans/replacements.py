"""Nearest stations that report better, found over a widening grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailywx.sources.sinks import append_rows

EARTH_RADIUS_KM = 6371.0

#: Edges of the grid's cubes, in earth radii. The first is about 130 km; with the
#: last, the cubes around any place hold the whole earth.
CELL_EDGES = (0.02, 0.08, 0.32, 1.28, 5.12)


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> F.Column:
    """Great-circle distance between two positions in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half_lat, half_lon = (b - a) / 2, (F.radians(lon2) - F.radians(lon1)) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(edge: float) -> list[F.Column]:
    """The cube that a position lies in. Cubes in space have no edge at the date
    line and don't narrow towards the poles."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(p / edge).alias(axis) for p, axis in zip(place, "xyz", strict=True)]


def nearest_better_stations(targets: DataFrame, days: DataFrame, positions: DataFrame, folder: str) -> DataFrame:
    """For each target station the nearest other one that reports on more days.

    ``targets(station_id)``; ``days(station_id, days)`` of all stations, none
    missing that reports; ``positions(station_id, latitude, longitude)``, where
    a station may have several. Targets are no replacements. Returns station_id,
    days, replacement_id, distance_km and replacement_days; the last three are
    NULL if the target has no position or no station reports on more days. Of
    equally near stations the smallest id wins.

    Targets look into the cubes around their own, and only into those with a
    station that reports on more days. One found within a cube's edge is the
    nearest, as everything that near lies in these cubes; the other targets go
    on with larger cubes. Intermediate tables are written to ``folder``.
    """
    spark = targets.sparkSession
    positions = positions.select("station_id", "latitude", "longitude").dropna().distinct()
    ids = targets.select("station_id").distinct()

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    own = stored(
        ids.join(days, "station_id", "left").select("station_id", F.coalesce("days", F.lit(0)).cast("long").alias("days")), "targets"
    )
    others = stored(days.join(ids, "station_id", "left_anti").join(positions, "station_id"), "candidates")
    most = others.agg(F.max("days")).first()[0] or 0
    # Without this, targets that nobody surpasses would look through all cubes.
    waiting = own.where(F.col("days") < most).join(positions, "station_id")

    found_path = f"{folder}/found"
    for step, edge in enumerate(CELL_EDGES):
        cells = others.select("*", *_cell(edge))
        best = cells.groupBy("x", "y", "z").agg(F.max("days").alias("most"))
        around = waiting.select("station_id", "days", "latitude", "longitude", *_cell(edge))
        for axis in "xyz":
            around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + k for k in (-1, 0, 1)])))
        asked = around.join(best, ["x", "y", "z"]).where("most > days").select(
            F.col("station_id").alias("target_id"), F.col("days").alias("target_days"),
            F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "x", "y", "z",
        )
        near = (
            asked.join(cells, ["x", "y", "z"])
            .where("days > target_days")
            .withColumn("distance_km", distance_km("lat", "lon", "latitude", "longitude"))
            .groupBy("target_id")
            .agg(F.min(F.struct("distance_km", F.col("station_id").alias("replacement_id"), F.col("days").alias("replacement_days"))).alias("r"))
            .select("target_id", "r.*")
        )
        last = edge == CELL_EDGES[-1]
        if not last:
            # The edge is a chord through the earth. A hair less, for rounding.
            near = near.where(F.col("distance_km") <= 2 * EARTH_RADIUS_KM * math.asin(edge / 2) * (1 - 1e-9))
        if step == 0:
            near.write.mode("overwrite").parquet(found_path)
        else:
            append_rows(near, found_path)
        found = spark.read.parquet(found_path)
        open_targets = waiting.join(found, F.col("station_id") == F.col("target_id"), "left_anti")
        if last or open_targets.isEmpty():
            break
        waiting = stored(open_targets, f"waiting-{step}")
    return own.join(found, F.col("station_id") == F.col("target_id"), "left").select(
        "station_id", "days", "replacement_id", "distance_km", "replacement_days"
    )
