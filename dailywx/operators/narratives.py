"""The narrative chain: work lists, prompt records, batches, prompts, the
built-in template, reply parsing, key validation and the insert-or-ignore
merge.

Everything up to the model call runs as JVM expressions: records are JSON
text assembled from typed columns, batches come from a per-station window
(bounded by the days in the window, since the mart holds one row per
station-day), and replies are parsed as VARIANT values. Only the model call
itself runs in Python workers (``dailywx.plans.generation``).
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailywx.config import METADATA_COLUMNS
from dailywx.functions import iso_date, json_value, one_decimal, parse_obs_date

KEY = ["station_id", "obs_date"]
TRACE_SUFFIX = "_is_trace"


# Work lists ---------------------------------------------------------------------


def pending_rows(mart: DataFrame, narratives: DataFrame) -> DataFrame:
    """Mart rows with no narrative for their (station_id, obs_date).

    Only keys are compared, so a narrative whose mart values changed still
    counts as done.
    """
    return mart.join(narratives.select(*KEY), KEY, "left_anti").select(*mart.columns)


def next_pending(pending: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` pending rows in key order (a top-k, not a full sort)."""
    return pending.orderBy(*KEY).limit(n)


def stale_narratives(narratives: DataFrame, mart: DataFrame) -> DataFrame:
    """Narratives whose station-day has no mart row."""
    return narratives.join(mart.select(*KEY), KEY, "left_anti").select(*narratives.columns)


def added_narratives(after: DataFrame, before: DataFrame) -> DataFrame:
    """Rows of ``after`` whose key ``before`` does not have.

    Keys compress so well that Spark takes them for small, so a merge join is
    asked for: a broadcast would hold those of the whole table in every executor.
    """
    return after.join(before.select(*KEY).hint("merge"), KEY, "left_anti").select(*after.columns)


def narrative_backlog_by_city(mart: DataFrame, narratives: DataFrame) -> DataFrame:
    """Per city: mart rows, rows with a narrative, rows pending, share done."""
    done_keys = narratives.select(*KEY).distinct().withColumn("done", F.lit(1))
    counts = (
        mart.select("city", *KEY)
        .join(done_keys, KEY, "left")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("mart_rows"), F.count("done").alias("done"))
    )
    return counts.select(
        "city",
        "mart_rows",
        "done",
        (F.col("mart_rows") - F.col("done")).alias("pending"),
        (F.col("done") / F.col("mart_rows")).alias("done_share"),
    )


# Prompt material ------------------------------------------------------------------


def expected_element_sets(station_elements: DataFrame) -> DataFrame:
    """Per station, the sorted lower-cased elements it should report."""
    return station_elements.groupBy("station_id").agg(
        F.array_sort(F.collect_set(F.lower("element"))).alias("elements")
    )


def units_legend(elements: DataFrame) -> DataFrame:
    """One row: ``- <element>: <unit>`` per configured element, sorted by element."""
    lines = F.array_sort(F.collect_list(F.struct(F.lower("element").alias("e"), "unit")))
    return elements.agg(
        F.array_join(
            F.transform(lines, lambda x: F.concat(F.lit("- "), x["e"], F.lit(": "), x["unit"])), "\n"
        ).alias("legend")
    )


# Working columns that travel with mart rows through a generation pass.
BATCH_COLUMNS = ("batch_seq", "position", "batch_id", "elements")


def metric_names(mart: DataFrame) -> list[str]:
    return [c for c in mart.columns if c not in METADATA_COLUMNS and c not in BATCH_COLUMNS]


def _with_expected(rows: DataFrame, expected_sets: DataFrame) -> DataFrame:
    """Attach each station's expected set; a station without one gets []."""
    return rows.join(expected_sets.select("station_id", "elements"), "station_id", "left").withColumn(
        "elements", F.coalesce("elements", F.array().cast("array<string>"))
    )


def record_json(metrics: list[str]) -> Column:
    """The prompt record of a mart row joined with its ``elements`` set.

    A JSON object in mart column order: the metadata keys always, a metric
    and its trace key only when the station should report the element.
    NULL becomes an explicit null, so a kept NULL differs from a dropped
    key; the date is ISO text and non-ASCII text stays unescaped.
    """
    entries = []
    for name in (*METADATA_COLUMNS, *metrics):
        if name == "obs_date":
            value = json_value(iso_date("obs_date"))
        elif name in ("latitude", "longitude", "elevation_m") or (
            name not in METADATA_COLUMNS and not name.endswith(TRACE_SUFFIX)
        ):
            value = json_value(name, "double")
        elif name.endswith(TRACE_SUFFIX):
            value = json_value(name, "boolean")
        else:
            value = json_value(name)
        pair = F.concat(F.lit(json.dumps(name) + ":"), value)
        if name not in METADATA_COLUMNS:
            pair = F.when(F.array_contains("elements", name.removesuffix(TRACE_SUFFIX)), pair)
        entries.append(pair)
    # concat_ws leaves out NULLs, and is compiled, which functions with a lambda are not.
    return F.concat(F.lit("{"), F.concat_ws(",", *entries), F.lit("}"))


def prompt_records(pending: DataFrame, expected_sets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(station_id, obs_date, *keep, record) for every pending mart row."""
    metrics = metric_names(pending)
    return _with_expected(pending, expected_sets).select(
        "station_id", "obs_date", *keep, record_json(metrics).alias("record")
    )


def with_batches(pending: DataFrame, size: int = 25) -> DataFrame:
    """Pending rows with ``batch_seq`` and ``position``: each station's days
    numbered from 0 in date order, in batches of ``size``.

    Batches never span stations. The window partitions by station, and a
    station has at most one mart row per day, so a partition is bounded by
    the days of the build window however skewed the raw feed is.
    """
    if size < 1:
        raise ValueError("batch size must be positive")
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date")) - 1
    return (
        pending.withColumn("_rn", rank)
        .withColumn("batch_seq", F.floor(F.col("_rn") / size).cast("int"))
        .withColumn("position", (F.col("_rn") % size).cast("int"))
        .drop("_rn")
    )


def assign_batches(pending: DataFrame, size: int = 25) -> DataFrame:
    """(station_id, obs_date, batch_seq, position) for every pending row."""
    return with_batches(pending, size).select("station_id", "obs_date", "batch_seq", "position")


# The instructions sent with every batch. The legend and records follow them.
PROMPT_RULES = """TASK
Describe the weather of single days at weather stations. The input is a JSON array at the end of this message; each of its objects holds one station's readings for one day.

TEXT
Two to three plain sentences per object, about that day alone.
Numbers come from the object and carry the unit listed under UNITS: tmax 21.4 becomes "a high of 21.4 celsius".
A reading of null is reported as unavailable. A reading the object does not have is passed over in silence.
If a key such as prcp_is_trace is true, say that a trace was recorded, whatever the number says.

ANSWER
A JSON array and nothing around it. For each input object it has one object with three strings: station_id and obs_date, character for character as given, and narrative, the text.

UNITS
"""
RECORDS_HEADER = "\n\nRecords (JSON array):\n"


def legend_text(elements: DataFrame) -> str:
    """The units legend as one string (one short line per configured element)."""
    return units_legend(elements).first()["legend"] or ""


def build_prompts(records: DataFrame, legend: str) -> DataFrame:
    """One prompt per (station_id, batch_seq): rules, the legend verbatim and
    the batch's records as a JSON array in position order.

    ``records`` carries ``batch_seq`` and ``position`` (``prompt_records`` of
    ``with_batches``). A batch holds at most the batch size of records, so
    collecting one batch's records is bounded.
    """
    grouped = (
        records.groupBy("station_id", "batch_seq")
        .agg(F.array_sort(F.collect_list(F.struct("position", "record"))).alias("items"))
    )
    array_text = F.concat(
        F.lit("["), F.array_join(F.transform("items", lambda x: x["record"]), ", "), F.lit("]")
    )
    return grouped.select(
        "station_id",
        "batch_seq",
        F.size("items").alias("n_records"),
        F.concat(F.lit(PROMPT_RULES + legend + RECORDS_HEADER), array_text).alias("prompt"),
    )


# The built-in template -------------------------------------------------------------


def element_units(elements: DataFrame) -> dict[str, str]:
    """Mart column of each configured element -> unit; the configuration is a handful of rows."""
    return {r.element.lower(): r.unit for r in elements.select("element", "unit").collect() if r.element}


def render_narratives(
    pending: DataFrame, expected_sets: DataFrame, units: dict[str, str], keep: tuple[str, ...] = ()
) -> DataFrame:
    """A deterministic two-sentence narrative per pending row.

    The first sentence names the city and ISO date. The second lists every
    metric the station should report: its value with one decimal and its
    unit, or "unavailable" when NULL, and "a trace amount" when the trace
    flag is true (also at 0.0). Metrics outside the station's set are not
    mentioned, and no other number appears.
    """
    metrics = [m for m in metric_names(pending) if not m.endswith(TRACE_SUFFIX)]
    fragments = []
    for m in metrics:
        unit = units.get(m, "")
        value, trace = F.col(m), F.col(m + TRACE_SUFFIX) if m + TRACE_SUFFIX in pending.columns else F.lit(None)
        trace_note = F.when(trace, F.lit(" (a trace amount)")).otherwise(F.lit(""))
        text = F.when(
            value.isNotNull(), F.concat(F.lit(f"{m} "), one_decimal(value), F.lit(f" {unit}"), trace_note)
        ).otherwise(F.concat(F.lit(f"{m} unavailable"), trace_note))
        fragments.append(F.when(F.array_contains(F.col("elements"), F.lit(m)), text))
    readings = F.concat_ws("; ", *fragments) if fragments else F.lit("")
    second = F.when(readings == "", F.lit("No readings are expected from this station.")).otherwise(
        F.concat(F.lit("Readings: "), readings, F.lit("."))
    )
    first = F.concat(
        F.lit("Weather for "), F.coalesce(F.col("city"), F.col("station_id")), F.lit(" on "),
        iso_date("obs_date"), F.lit(".")
    )
    return _with_expected(pending, expected_sets).select(
        "station_id", "obs_date", *keep, F.concat(first, F.lit(" "), second).alias("narrative")
    )


def template_text_model(prompt: str) -> str:
    """An offline stand-in for a text model that follows ``PROMPT_RULES``.

    Reads the legend and records from a prompt built by ``build_prompts``
    and replies with the JSON array the rules ask for. Useful to dry-run a
    generation job, or to test it, without a model service.
    """
    legend_text, _, records_text = prompt.partition(RECORDS_HEADER)
    units = dict(re.findall(r"^- ([^:\n]+): (.+)$", legend_text, flags=re.M))
    items = []
    for rec in json.loads(records_text):
        parts = []
        for key, value in rec.items():
            if key in METADATA_COLUMNS or key.endswith(TRACE_SUFFIX):
                continue
            trace = " (a trace amount)" if rec.get(key + TRACE_SUFFIX) is True else ""
            if value is None:
                parts.append(f"{key} unavailable{trace}")
            else:
                parts.append(f"{key} {float(value):.1f} {units.get(key, '')}{trace}")
        second = f"Readings: {'; '.join(parts)}." if parts else "No readings are expected from this station."
        place = rec.get("city") or rec.get("station_id")
        items.append(
            {
                "station_id": rec["station_id"],
                "obs_date": rec["obs_date"],
                "narrative": f"Weather for {place} on {rec['obs_date']}. {second}",
            }
        )
    return json.dumps(items, ensure_ascii=False)


# Replies ---------------------------------------------------------------------------

ITEM_FIELDS = ("station_id", "obs_date", "narrative")


def _reply_items(replies: DataFrame) -> DataFrame:
    """Every element of every 'ok' reply whose body is exactly a JSON array.

    Spark's parser ignores text after a complete value. Inside brackets, and
    inside an object, such text breaks the syntax or adds an element, so the
    body must parse both ways and be the only element. Objects may repeat a key,
    whose last value counts; the session's parser is set to allow that.
    """
    replies.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>"
    )
    named = F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit("}")))
    alone = F.when(named.isNotNull() & (F.size(listed) == 1), listed[0])
    body = F.try_variant_get(alone, "$", "array<variant>")
    return (
        replies.where(F.col("status") == "ok")
        .select("batch_id", "attempt", body.alias("elements"))
        .select("batch_id", "attempt", "elements", F.posexplode_outer("elements").alias("item_pos", "item"))
    )


def _item_is_valid() -> Column:
    ok = F.lit(True)
    for f in ITEM_FIELDS:
        ok = ok & (
            F.coalesce(F.schema_of_variant(F.try_variant_get("item", f"$.{f}", "variant")), F.lit("")) == "STRING"
        )
    return ok


def parse_replies(replies: DataFrame) -> DataFrame:
    """(batch_id, attempt, item_pos, station_id, obs_date, narrative) items.

    Only 'ok' replies whose body is exactly a JSON array count; an element is
    kept when it is an object whose three fields are all strings. Positions
    count dropped elements; texts are kept exactly as sent.
    """
    return (
        _reply_items(replies)
        .where(F.col("item").isNotNull() & _item_is_valid())
        .select(
            "batch_id",
            "attempt",
            F.col("item_pos").cast("int").alias("item_pos"),
            *[F.try_variant_get("item", f"$.{f}", "string").alias(f) for f in ITEM_FIELDS],
        )
    )


def unparseable_replies(replies: DataFrame) -> DataFrame:
    """'ok' replies that yield no item, with the reason."""
    per_reply = (
        _reply_items(replies)
        .groupBy("batch_id", "attempt")
        .agg(
            F.max(F.col("elements").isNull()).alias("not_array"),
            F.max(F.size("elements")).alias("n"),
            F.count_if(F.col("item").isNotNull() & _item_is_valid()).alias("valid"),
        )
    )
    reason = (
        F.when(F.col("not_array"), F.lit("not_json_array"))
        .when(F.col("n") == 0, F.lit("empty_array"))
        .otherwise(F.lit("no_valid_items"))
    )
    return per_reply.where(F.col("valid") == 0).select(
        "batch_id", F.col("attempt").cast("int").alias("attempt"), reason.alias("reason")
    )


def validate_echoed_keys(items: DataFrame, sent: DataFrame) -> DataFrame:
    """Items with ``accepted``: their (batch, station, date text) was sent.

    Keys compare as exact text, so another batch's key, a reformatted date,
    an invented station or different case are rejected. Both sides grow with the
    run and compress so well that Spark takes them for small, so a merge join is
    asked for: a broadcast would hold every key sent in the driver.
    """
    sent_keys = (
        sent.select("batch_id", "station_id", "obs_date").distinct().withColumn("sent", F.lit(True))
    )
    return items.join(sent_keys.hint("merge"), ["batch_id", "station_id", "obs_date"], "left").select(
        *items.columns, F.coalesce("sent", F.lit(False)).alias("accepted")
    )


def winning_items(validated: DataFrame, replies: DataFrame) -> DataFrame:
    """The first accepted item per (station_id, obs_date).

    First means the earliest reply ``received_at``, then the lowest attempt,
    then the lowest position in the reply. The date is parsed from the
    echoed ISO text. Replies are joined by merging, as they grow with the run.
    """
    meta = replies.select("batch_id", "attempt", "received_at", "model_name")
    accepted = (
        validated.where(F.col("accepted"))
        .join(meta.hint("merge"), ["batch_id", "attempt"])
        .withColumn("obs_day", parse_obs_date(F.col("obs_date")))
        .where(F.col("obs_day").isNotNull())
    )
    first = F.min(
        F.struct("received_at", "attempt", "item_pos", "batch_id", "narrative", "model_name")
    ).alias("w")
    return accepted.groupBy("station_id", "obs_day").agg(first).select(
        "station_id",
        F.col("obs_day").alias("obs_date"),
        "w.narrative",
        "w.model_name",
        "w.batch_id",
    )


def new_narrative_rows(winners: DataFrame, narratives: DataFrame, generated_at: Column | None = None) -> DataFrame:
    """Winning items whose key is not yet in ``narratives``, as narrative rows."""
    stamp = generated_at if generated_at is not None else F.localtimestamp()
    return winners.join(narratives.select(*KEY), KEY, "left_anti").select(
        "station_id", "obs_date", "narrative", "model_name", stamp.alias("generated_at"), "batch_id"
    )


def batch_stats(sent: DataFrame, replies: DataFrame, items: DataFrame, validated: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per sent batch: records sent, attempts, errors, items received,
    accepted and inserted (zeros for a batch without replies).

    Every row of the five tables counts towards its batch in one aggregation,
    so none of them is joined or held as a whole.
    """
    counted = {
        "sent": sent,
        "attempts": replies,
        "errors": replies.where(F.col("status") == "error"),
        "received": items,
        "accepted": validated.where("accepted"),
        "inserted": inserted,
    }
    marks = [
        rows.select("batch_id", F.lit(name).alias("what")).where((F.lit(name) == "sent") | F.col("batch_id").isNotNull())
        for name, rows in counted.items()
    ]
    return (
        reduce(DataFrame.unionAll, marks)
        .groupBy("batch_id")
        .agg(*[F.count_if(F.col("what") == name).alias(name) for name in counted])
        .where(F.col("sent") > 0)
    )


# Fact check --------------------------------------------------------------------------

# Characters read as a minus sign: hyphen-minus and the Unicode minus.
MINUS_SIGNS = "-\u2212"
# Characters allowed between a number and its unit: space, no-break space
# and narrow no-break space.
NO_BREAK_SPACES = " \u00a0\u202f"


def claim_pattern(units: list[str]) -> str:
    """A signed decimal number, optional (no-break) spaces, then a unit."""
    alternatives = "|".join(re.escape(u) for u in sorted(set(units), key=lambda u: (-len(u), u)))
    return f"(?i)([{MINUS_SIGNS}]?)([0-9]+(?:\\.[0-9]+)?)[{NO_BREAK_SPACES}]*({alternatives})"


def narrative_fact_check(
    narratives: DataFrame, mart: DataFrame, elements: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Numbers stated with a configured unit that match no value of the row.

    A claim is supported when some non-NULL metric of its mart row whose
    element has the claim's unit is within ``tolerance``. One row per
    unsupported claim with its 1-based position among the text's claims.
    """
    units = element_units(elements)
    if not units:
        raise ValueError("no configured units")
    pattern = claim_pattern(list(units.values()))
    metrics = [m for m in metric_names(mart) if not m.endswith(TRACE_SUFFIX)]
    values = F.array(
        *[
            F.struct(F.lit(units[m].lower()).alias("unit"), F.col(m).alias("v"))
            for m in metrics
            if m in units
        ]
    )
    rows = narratives.select(*KEY, "narrative").join(mart.select(*KEY, values.alias("values")), KEY)
    # One scan of each text for whole claims; each short match is then split
    # into sign, number and unit.
    matches = F.regexp_extract_all(F.col("narrative"), F.lit(pattern), 0)
    exploded = rows.select(*KEY, "values", F.posexplode(matches).alias("pos", "m")).select(
        *KEY,
        "values",
        (F.col("pos") + 1).cast("int").alias("claim_pos"),
        (
            F.when(F.regexp_extract("m", pattern, 1) != "", F.lit(-1.0)).otherwise(F.lit(1.0))
            * F.regexp_extract("m", pattern, 2).cast("double")
        ).alias("claim_value"),
        F.lower(F.regexp_extract("m", pattern, 3)).alias("unit"),
    )
    supported = F.exists(
        "values",
        lambda m: (m["unit"] == F.col("unit"))
        & m["v"].isNotNull()
        & (F.abs(m["v"] - F.col("claim_value")) <= F.lit(tolerance)),
    )
    return exploded.where(~supported).select(*KEY, "claim_pos", "claim_value", "unit")


# Judging narratives ------------------------------------------------------------------

# Instructions for a second model that checks narratives against their records.
JUDGE_RULES = """You check short daily weather narratives against the data they were written from. For every item in the JSON array at the end, decide whether the narrative is faithful to its record: every value it states matches the record, with the unit from the legend below; a metric whose value is null is not given a value; a metric absent from the record is not mentioned; a true "_is_trace" flag is not contradicted.

Reply with only a JSON array holding one object per item, with the keys "station_id", "obs_date", "faithful" (true or false) and "reason" (one short sentence).

Units:
"""
JUDGE_ITEMS_HEADER = "\n\nItems (JSON array):\n"


def judge_items(narratives: DataFrame, mart: DataFrame, expected_sets: DataFrame) -> DataFrame:
    """One JSON item per narrative whose key has a mart row: its keys, the
    record the narrative should describe and the narrative text."""
    rows = mart.join(narratives.select(*KEY), KEY, "left_semi")
    records = prompt_records(rows, expected_sets).join(narratives.select(*KEY, "narrative"), KEY)
    item = F.concat(
        F.lit('{"station_id":'), json_value("station_id"),
        F.lit(',"obs_date":'), json_value(iso_date("obs_date")),
        F.lit(',"record":'), F.col("record"),
        F.lit(',"narrative":'), json_value("narrative"),
        F.lit("}"),
    )
    return records.select(*KEY, item.alias("item"))


def build_judge_prompts(items: DataFrame, legend: str) -> DataFrame:
    """One prompt per (station_id, batch_seq) of ``with_batches(items)``."""
    grouped = items.groupBy("station_id", "batch_seq").agg(
        F.array_sort(F.collect_list(F.struct("position", "item"))).alias("items")
    )
    array_text = F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["item"]), ", "), F.lit("]"))
    return grouped.select(
        "station_id",
        "batch_seq",
        F.size("items").alias("n_items"),
        F.concat(F.lit(JUDGE_RULES + legend + JUDGE_ITEMS_HEADER), array_text).alias("prompt"),
    )


def parse_verdicts(replies: DataFrame) -> DataFrame:
    """(batch_id, attempt, item_pos, station_id, obs_date, faithful, reason)
    from judge replies: elements with string keys and a boolean verdict."""

    def kind(field: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_variant_get("item", f"$.{field}", "variant")), F.lit(""))

    valid = (kind("station_id") == "STRING") & (kind("obs_date") == "STRING") & (kind("faithful") == "BOOLEAN")
    return (
        _reply_items(replies)
        .where(F.col("item").isNotNull() & valid)
        .select(
            "batch_id",
            "attempt",
            F.col("item_pos").cast("int").alias("item_pos"),
            F.try_variant_get("item", "$.station_id", "string").alias("station_id"),
            F.try_variant_get("item", "$.obs_date", "string").alias("obs_date"),
            F.try_variant_get("item", "$.faithful", "boolean").alias("faithful"),
            F.try_variant_get("item", "$.reason", "string").alias("reason"),
        )
    )


def offline_judge(prompt: str) -> str:
    """A rule-based stand-in for a judging model, for dry runs and tests.

    A narrative is judged faithful when every number it states with a
    legend unit matches, within 0.05, a value of its record with that unit.
    """
    legend_text, _, items_text = prompt.partition(JUDGE_ITEMS_HEADER)
    units = dict(re.findall(r"^- ([^:\n]+): (.+)$", legend_text, flags=re.M))
    pattern = re.compile(claim_pattern(list(set(units.values()))))
    verdicts = []
    for item in json.loads(items_text):
        record = item["record"]
        values = [
            (units[k].lower(), v) for k, v in record.items()
            if k in units and isinstance(v, (int, float)) and not isinstance(v, bool)
        ]
        unsupported = 0
        for sign, number, unit in pattern.findall(item["narrative"]):
            claim = float(number) * (-1.0 if sign else 1.0)
            if not any(u == unit.lower() and abs(v - claim) <= 0.05 for u, v in values):
                unsupported += 1
        verdicts.append(
            {
                "station_id": item["station_id"],
                "obs_date": item["obs_date"],
                "faithful": unsupported == 0,
                "reason": "every stated value matches the record"
                if unsupported == 0
                else f"{unsupported} stated value(s) match no reading of the record",
            }
        )
    return json.dumps(verdicts, ensure_ascii=False)


def narrative_accuracy_by_model(
    narratives: DataFrame, mart: DataFrame, elements: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Per model: narratives whose key has a mart row, those with at least one
    stated value that matches no reading (``narrative_fact_check``), and
    their share."""
    checked = narratives.join(mart.select(*KEY), KEY, "left_semi").select(*KEY, "model_name")
    flagged = narrative_fact_check(narratives, mart, elements, tolerance).select(*KEY).distinct()
    return (
        checked.join(flagged.withColumn("flagged", F.lit(1)), KEY, "left")
        .groupBy("model_name")
        .agg(F.count(F.lit(1)).alias("narratives"), F.count("flagged").alias("with_unsupported"))
        .withColumn("unsupported_share", F.col("with_unsupported") / F.col("narratives"))
    )
