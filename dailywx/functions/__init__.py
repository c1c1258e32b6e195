"""Column expressions shared by the staging, daily and report steps.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM. ANSI mode is on in Spark 4, so every
conversion from text uses a ``try_`` form guarded by a pattern: malformed text
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns accepted by the parsers below, up to the very end of the text.
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
DASHED_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_field(c: Column | str) -> Column:
    """Strip spaces and tabs from both ends; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c), F.lit(" \t")), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces (only spaces); an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def parse_obs_date(c: Column | str) -> Column:
    """Read ``YYYYMMDD`` or ``YYYY-M-D`` text as a date.

    Other text, impossible calendar days and NULL give NULL. Spark's plain
    date cast would accept a bare year or trailing text, so both shapes are
    matched first; the matched text then goes through the date cast, which
    is much cheaper per row than a pattern-based formatter.
    """
    c = _col(c)
    dashed = F.concat(c.substr(1, 4), F.lit("-"), c.substr(5, 2), F.lit("-"), c.substr(7, 2))
    return F.when(c.rlike(COMPACT_DATE_PATTERN), dashed.try_cast("date")).when(
        c.rlike(DASHED_DATE_PATTERN), c.try_cast("date")
    )


def parse_int(c: Column | str) -> Column:
    """An optional minus sign followed by digits, as an int; else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_year(c: Column | str) -> Column:
    """Digits only, as an int; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal text as a double; words such as ``NaN`` give NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def sentinel_to_null(c: Column | str, sentinel: float | int) -> Column:
    """NULL where the value equals the source's "missing" sentinel."""
    return F.nullif(_col(c), F.lit(sentinel))


def trace_flag(mflag: Column | str) -> Column:
    """True for measurement flag ``T``, false for another flag, NULL for none."""
    return _col(mflag) == F.lit("T")


def month_start(c: Column | str) -> Column:
    """First day of the date's month, still a DATE."""
    return F.trunc(_col(c), "month")


def iso_date(c: Column | str) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def one_decimal(c: Column | str) -> Column:
    """A number as text with exactly one decimal, half-up; NULL stays NULL."""
    return _col(c).cast("decimal(38,1)").cast("string")


def json_value(c: Column | str, kind: str = "string") -> Column:
    """A column's value as JSON text: ``null`` for NULL, quoted and escaped
    text for strings (non-ASCII letters left unescaped), bare numbers and
    booleans. ``kind`` is the column's type: string, double or boolean."""
    c = _col(c)
    if kind == "string":
        text = F.to_json(F.array(c))
        return text.substr(F.lit(2), F.length(text) - F.lit(2))
    if kind == "double":
        return F.when(c.isNull() | F.isnan(c), F.lit("null")).otherwise(c.cast("string"))
    return F.coalesce(c.cast("string"), F.lit("null"))


# Decimal type used to add up measured values exactly.
EXACT_SUM_TYPE = "decimal(38,10)"


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column computed exactly in decimal, then one rounding
    to double: the result does not depend on row order or partitioning.
    NULLs are ignored; all-NULL gives NULL."""
    return F.sum(_col(c).cast(EXACT_SUM_TYPE)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values: ``exact_sum`` divided by their count."""
    return exact_sum(c) / F.count(_col(c))
