"""Spans of text, as the operators that search texts report them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: (kind, start, end): code points, end exclusive.
Span = tuple[str, int, int]

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"
_ARROW_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def span_finder(make: Callable[[], Callable[[str], Sequence[Span]]]):
    """A column function that gives the spans of each text, NULL counting as
    empty. ``make`` builds the finder, once for each batch of rows."""

    def find(column: pa.Array) -> pa.Array:
        finder = make()
        found = []
        for value in column:
            text = value.as_py()
            found.append([{"kind": k, "start": s, "end": e} for k, s, e in finder(text)] if text else [])
        return pa.array(found, _ARROW_TYPE)

    return F.arrow_udf(find, SPANS_TYPE).asNondeterministic()


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def listed_digest(spans: Column, kinds: Sequence[str]) -> Column:
    """SHA-256 of the list of the spans of some kinds."""
    return F.sha2(listed(F.filter(spans, lambda span: span["kind"].isin(*kinds))), 256)
