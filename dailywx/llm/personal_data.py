"""Personal data by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
URL schemes and account cues. Around each anchor a small parser finds the
boundaries of an address or account number, and a check (value ranges, digit
counts, check digits) accepts or drops it. The rest of the text is not parsed.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.columns import free_name
from dailywx.llm.spans import Span, count_kind, listed, listed_digest, span_finder

#: In the order in which spans are reported.
KINDS = ("email", "ip", "card", "phone", "login", "iban")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/?#:@]+:[^\s/?#@]+)@")
_IBAN = re.compile(r"iban[\x20:#.-]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})", re.IGNORECASE | re.ASCII)


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", *"0123456789", "://", "iban", "IBAN", "Iban"):
        automaton.add_word(anchor, anchor)
    automaton.make_automaton()
    return automaton


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _passes_mod_97(account: str) -> bool:
    plain = account.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _is_byte(digits: str) -> bool:
    """Whether digits of any length stand for a number up to 255."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def find_personal_data(text: str) -> list[Span]:
    """Spans of each kind, leftmost first and without overlaps within a kind.
    A candidate that fails its check is dropped and not tried from a later start."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for last, anchor in _anchors().iter(text):
        if anchor == "@":
            start = last
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (match := _DOMAIN.match(text, last)):
                take("email", start, match.end(), True)
        elif anchor == "+":
            if match := _PHONE.match(text, last):
                take("phone", last, match.end(), 9 <= len(_digits(match[0])) <= 15)
        elif anchor == "://":
            if match := _LOGIN.match(text, last - 2):
                take("login", *match.span(1), True)
        elif len(anchor) == 1:
            # The first digit of a run decides; later ones of the run add nothing.
            if last >= done["card"] and (match := _CARD.match(text, last)):
                digits = _digits(match[0])
                take("card", last, match.end(), 13 <= len(digits) <= 19 and _passes_luhn(digits))
            if last >= done["ip"]:
                if match := _IP.match(text, last):
                    take("ip", last, match.end(), all(_is_byte(part) for part in match[0].split(".")))
                else:
                    end = last + 1
                    while end < len(text) and text[end] in "0123456789":
                        end += 1
                    done["ip"] = end
        elif match := _IBAN.match(text, last - 3):
            take("iban", *match.span(1), _passes_mod_97(match[1]))
    return [span for kind in KINDS for span in found[kind]]


def personal_data_spans(text: Column) -> Column:
    """The spans of personal data in each text; NULL counts as empty."""
    return span_finder(lambda: find_personal_data)(text)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets. Spans
    that overlap are replaced as one, named for the first."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("text"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(done: Column, span: Column) -> Column:
        between = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        return F.when(
            span["start"] >= done["end"],
            F.struct(span["end"].alias("end"), F.concat(done["text"], between, F.lit("<"), span["kind"], F.lit(">")).alias("text")),
        ).otherwise(F.struct(F.greatest(span["end"], done["end"]).alias("end"), done["text"].alias("text")))

    whole = F.aggregate(ordered, start, replace, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(whole)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all rows and columns stay,
    and NULL and empty texts are unchanged."""
    spans = free_name(docs, "spans")
    found = docs.withColumn(spans, personal_data_spans(F.col(text)))
    return found.withColumn(text, masked(F.col(text), F.col(spans))).drop(spans)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    spans = F.col("found")
    return docs.select("doc_id", personal_data_spans(F.col("text")).alias("found")).select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        listed_digest(spans, BASE_KINDS).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
