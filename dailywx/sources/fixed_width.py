"""Fixed-width text files as all-string tables.

Each line is cut at 1-based inclusive character positions; every field is
stripped of spaces and tabs and an empty field, or one past a line cut short,
is NULL. Lines that hold only spaces and tabs are skipped. Everything is a
narrow projection: no shuffle, and text files split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.config import COUNTRY_LAYOUT, INVENTORY_LAYOUT, STATION_LAYOUT
from dailywx.functions import strip_field

Layout = Sequence[tuple[str, int, int]]

NON_BLANK_PATTERN = r"[^ \t]"


def parse_fixed_width(lines: DataFrame, layout: Layout, line_col: str = "line") -> DataFrame:
    """Cut a column of text lines into one string column per layout field."""
    line = F.col(line_col)
    fields = [
        strip_field(F.substring(line, first, last - first + 1)).alias(name)
        for name, first, last in layout
    ]
    return lines.where(line.rlike(NON_BLANK_PATTERN)).select(*fields)


def read_fixed_width_text(spark: SparkSession, path: str | list[str], layout: Layout) -> DataFrame:
    """Read UTF-8 text files and cut their lines by ``layout``."""
    return parse_fixed_width(spark.read.text(path), layout, line_col="value")


def raw_stations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return parse_fixed_width(lines, STATION_LAYOUT, line_col)


def raw_inventory(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return parse_fixed_width(lines, INVENTORY_LAYOUT, line_col)


def raw_countries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return parse_fixed_width(lines, COUNTRY_LAYOUT, line_col)


def format_fixed_width(df: DataFrame, layout: Layout, line_col: str = "line") -> DataFrame:
    """The inverse cut: pad each field to its positions and join into a line.

    Used to write metadata back out as text files; trailing blanks are cut,
    as the published files do.
    """
    parts = []
    cursor = 1
    for name, first, last in layout:
        if first > cursor:
            parts.append(F.lit(" " * (first - cursor)))
        parts.append(F.rpad(F.coalesce(F.col(name), F.lit("")), last - first + 1, " "))
        cursor = last + 1
    return df.select(F.rtrim(F.concat(*parts)).alias(line_col))
