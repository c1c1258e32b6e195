"""Readers and writers: fixed-width text, observation CSV, seeds, sinks."""

from dailywx.sources.fixed_width import (
    format_fixed_width,
    parse_fixed_width,
    raw_countries,
    raw_inventory,
    raw_stations,
    read_fixed_width_text,
)
from dailywx.sources.observations import (
    RAW_OBSERVATION_SCHEMA,
    read_observation_csv,
    station_file_paths,
    write_observation_csv,
)
from dailywx.sources.seeds import SeedKeyError, require_unique_seeds, seed_key_check
from dailywx.sources.tables import Inputs, table_exists, table_path

__all__ = [
    "RAW_OBSERVATION_SCHEMA",
    "Inputs",
    "SeedKeyError",
    "format_fixed_width",
    "parse_fixed_width",
    "raw_countries",
    "raw_inventory",
    "raw_stations",
    "read_fixed_width_text",
    "read_observation_csv",
    "require_unique_seeds",
    "seed_key_check",
    "station_file_paths",
    "table_exists",
    "table_path",
    "write_observation_csv",
]
