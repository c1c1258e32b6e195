"""Conversation repair: the cheapest edits that give every conversation a legal
order of roles and rid it of blank and repeated turns.

A legal conversation is an optional system turn and then user and assistant in
turns, the assistant last; an empty one is legal too. Turns can be kept, given
another role, or deleted, and empty turns can be inserted, each at a cost.

The edits are found by a depth-first branch-and-bound search over prefixes. What
decides them, one letter for each turn, is small, so texts are not read for it:
they pass once more, in order, with their conversation's edits in front, and no
task ever holds a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = " \t\n\v\f\r"
#: Rows that a task hands to Spark at a time.
BATCH_ROWS = 1000

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off costs when it is not deleted.
TRUNCATED_COST = 5

#: Counts in a report, besides its id, edits and digest.
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

ROLES = {"u": "user", "a": "assistant"}
#: By the role placed last (none yet: empty): the one that may follow, besides a
#: system turn at the start.
NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
LEGAL_ENDS = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")

#: Letters of turns: the role's initial (``-`` for others), in upper case (``_``)
#: if the text breaks off, or ``x`` for a turn that has to go.
MUST_GO = "x"
_TRUNCATED = {"s": "S", "u": "U", "a": "A", "-": "_"}
_INITIAL = {v: k for k, v in _TRUNCATED.items()} | {k: k for k in _TRUNCATED}


def choices(letter: str, last: str) -> Iterator[tuple[str, int, str]]:
    """``(edit, cost, role placed last)`` of what can be done with a turn."""
    yield DELETE, COSTS[DELETE], last
    if letter != MUST_GO:
        initial = _INITIAL[letter]
        more = 0 if letter == initial else TRUNCATED_COST
        if initial == NEXT[last] or (initial == "s" and not last):
            yield KEEP, COSTS[KEEP] + more, initial
        yield REROLE, COSTS[REROLE] + more, NEXT[last]


def suffix_bounds(letters: str) -> list[dict[str, int]]:
    """For each turn, and the end, the least that the rest can cost after each role."""
    bounds: list[dict[str, int]] = []
    for letter in [None, *reversed(letters)]:
        if letter is None:
            here = {last: 0 if last in LEGAL_ENDS else COSTS[INSERT] * 2 for last in NEXT}
        else:
            here = {last: min(cost + bounds[-1][then] for _, cost, then in choices(letter, last)) for last in NEXT}
        for last in ("u", "s", "a", ""):
            here[last] = min(here[last], here[NEXT[last]] + COSTS[INSERT])
        bounds.append(here)
    return bounds[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and edits, the first in ASCII order of the cheapest.

    Unfinished edits wait on a stack, those with the lowest bound on top, and of
    these the first in ASCII order. So the first to be complete among equally
    cheap ones is the one wanted. Edits are dropped if others as cheap have led
    to the same turn and last role before, or if their bound is no lower than
    the cost of the best complete ones. When the stack is empty, these are proved best.
    """
    bounds = suffix_bounds(letters)
    reached: list[dict[str, int]] = [{} for _ in bounds]
    best: tuple[int, tuple | None] | None = None
    # Cost, turn, role placed last, and the edits as (edits before, last edit).
    stack: list[tuple[int, int, str, tuple | None]] = [(0, 0, "", None)]
    while stack:
        cost, turn, last, edits = stack.pop()
        if best and cost + bounds[turn][last] >= best[0]:
            continue
        if reached[turn].get(last, cost + 1) <= cost:
            continue
        reached[turn][last] = cost
        if turn == len(letters) and last in LEGAL_ENDS:
            best = cost, edits
            continue
        steps = [(turn, INSERT, COSTS[INSERT], NEXT[last])]
        if turn < len(letters):
            steps += [(turn + 1, *choice) for choice in choices(letters[turn], last)]
        steps.sort(key=lambda step: (step[2] + bounds[step[0]][step[3]], step[1]), reverse=True)
        stack += [(cost + more, then, placed, (edits, edit)) for then, edit, more, placed in steps]
    cost, edits = best
    found = []
    while edits:
        edits, edit = edits
        found.append(edit)
    return cost, "".join(reversed(found))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def in_batches(make, schema: StructType):
    """A function for ``mapInArrow`` from one that turns rows into rows of ``schema``."""
    arrow = to_arrow_schema(schema)

    def run(batches):
        found = make(_rows(batches))
        while some := list(islice(found, BATCH_ROWS)):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return run


def _plan(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Faults and edits of each conversation; its turns come in order."""
    for conv, turns in groupby(rows, itemgetter(0)):
        numbers, seen, letters, initials = set(), set(), [], []
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        for _, number, initial, blank, truncated, words in turns:
            fault = "blank" if blank else "duplicate" if words in seen else "truncated" if truncated else None
            if fault:
                faults[fault] += 1
            letters.append({None: initial, "truncated": _TRUNCATED[initial]}.get(fault, MUST_GO))
            initials.append(initial)
            numbers.add(number)
            seen.add(words)
        numbers.discard(None)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials))
        yield conv, gaps, *faults.values(), illegal, *cheapest_edits("".join(letters))


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each conversation's plan, as ``(plan, None, None, None)``, and its repaired turns,
    as ``(plan, turn, role, text)``."""
    current, last, edit, edits = None, "", "", iter("")
    for _, plan, number, role, text in rows:
        if plan is not None:
            current, last, edits = plan, "", iter(plan["audit"])
            yield current, None, None, None
        elif edit == KEEP:
            last = role[0]
            yield current, number, role, text
        elif edit == REROLE:
            last = NEXT[last]
            yield current, number, ROLES[last], text
        for edit in edits:
            if edit != INSERT:
                break  # for the next turn
            last = NEXT[last]
            yield current, None, ROLES[last], ""


def _turns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The operator's columns; NULL roles and texts become one space."""
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"),
    )
    # Tells turns apart, and puts those of one number in an order that both passes share.
    return rows.withColumn("words", F.unhex(F.md5(F.to_json(F.struct("role", "text")))))


def _report_schema(rows: DataFrame, *texts: str) -> StructType:
    schema = StructType([rows.schema["conv_id"]])
    for name in REPORT:
        schema = schema.add(name, "long")
    for name in texts:
        schema = schema.add(name, "string")
    return schema


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "words")


def plan_repairs(rows: DataFrame) -> DataFrame:
    """``conv_id``, the counts of :data:`REPORT` and the edits of each conversation."""
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    facts = rows.select(
        "conv_id",
        "turn",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        (ending == "").alias("blank"),
        (~ending.isin(".", "!", "?")).alias("truncated"),
        "words",
    )
    schema = _report_schema(rows, "audit")
    return _in_order(facts).mapInArrow(in_batches(_plan, schema), schema)


def _with_plans(rows: DataFrame) -> DataFrame:
    """Every conversation's edits, and behind them its turns in order."""
    plans = plan_repairs(rows)
    plan = F.struct("conv_id", *REPORT, "audit")
    ahead = plans.select("conv_id", plan.alias("plan"))
    both = ahead.unionByName(rows, allowMissingColumns=True).withColumn("behind", F.col("plan").isNull())
    return _in_order(both, "behind").select("conv_id", "plan", "turn", "role", "text")


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired turns: ``conv_id, position, turn, role, text``.

    Turns are taken in order of their number, NULL first. Those of an equal
    number follow each other in an arbitrary but fixed order, equal ones side
    by side. ``position`` counts from 0 in each conversation, and an inserted
    turn has no number. Blank turns and those that repeat an earlier one's role
    and text always go. A NULL role or text counts as one space, rows without a
    conversation id are one conversation, and an empty table gives no rows.
    """

    def repair(rows):
        for plan, number, new_role, new_text in _edited(rows):
            if new_role is None:
                places = count()
            else:
                yield plan["conv_id"], next(places), number, new_role, new_text

    source = _turns(turns, conv_id, turn, role, text)
    schema = StructType([source.schema["conv_id"]]).add("position", "long").add("turn", "long").add("role", "string").add("text", "string")
    return _with_plans(source).mapInArrow(in_batches(repair, schema), schema)


def report_repairs(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation: ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit, repaired_sha256``.

    ``gaps`` is the count of turn numbers that are missing between the first and
    the last. A turn counts as blank, or else as duplicate, or else as truncated
    (its text does not end in ``.``, ``!`` or ``?``); ``illegal`` is the count of neighbours whose
    roles may not follow each other. ``audit`` has an initial for each edit:
    Keep, Rerole, Delete, Insert. The digest is that of the repaired turns, as
    ``role:text`` in lines. Rows are taken as in :func:`repair_conversations`.
    """

    def report(rows):
        for _, repaired in groupby(_edited(rows), lambda row: row[0]["conv_id"]):
            plan, *_ = next(repaired)
            digest, joint = hashlib.sha256(), ""
            for _, _, new_role, new_text in repaired:
                digest.update(f"{joint}{new_role}:{new_text}".encode())
                joint = "\n"
            yield *plan.values(), digest.hexdigest()

    source = _turns(turns, conv_id, turn, role, text)
    schema = _report_schema(source, "audit", "repaired_sha256")
    return _with_plans(source).mapInArrow(in_batches(report, schema), schema)
