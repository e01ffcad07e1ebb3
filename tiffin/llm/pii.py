"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is one projection of column expressions: no shuffle, no Python in
tasks.  Spark gives the matched strings and the text between them but not the
positions, so positions are summed up from the lengths of both.

The patterns use possessive quantifiers and look-behinds only to stay linear
and free of recursion on very long runs; they match what the plain form in the
comment beside them matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import text_or_empty

#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.  ``needs`` is a character no match can do without, tested first."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    needs: str | None = None


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_digits(match: Column, least: int, most: int) -> Column:
    return F.length(_digits(match)).between(least, most)


def _octets(match: Column) -> Column:
    """Every part at most 255, however many digits or leading zeros it has."""
    return F.forall(
        F.split(match, r"\."),
        lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255),
    )


def _mod97(match: Column) -> Column:
    """The check of international account numbers: moved country code, letters as 10 to 35, remainder 1."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        value = F.when(char >= "A", F.ascii(char) - 55).otherwise(F.ascii(char) - 48)
        return ((rest * F.when(char >= "A", 100).otherwise(10) + value) % 97).cast("int")

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


#: The kinds that every caller gets, in the order of the report.
BASE_KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.7, "mail|contact|write|kontakt|correo", "@",
    ),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), parts at most 255
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, r"\bip\b|address|host|server|login", "."
    ),
    # [0-9]([\x20-]?[0-9])+, 13 to 19 digits that pass Luhn
    Kind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", lambda m: _has_digits(m, 13, 19) & F.call_function("luhn_check", _digits(m)),
        0.6, "card|visa|master|credit|karte|carte|tarjeta",
    ),
    # \+[0-9][\x20().0-9-]+[0-9], 9 to 15 digits
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: _has_digits(m, 9, 15), 0.5, "phone|call|tel|mobile|fax", "+"
    ),
)

#: Kinds found beside them: account numbers by their checksum, national ids only with a word that says so.
MORE_KINDS = (
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        _mod97, 0.7, "iban|account|bank|konto|compte|cuenta",
    ),
    Kind(
        "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True),
        0.3, r"\bssn\b|social security|national id",
    ),
)

SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def find_spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, in text order: leftmost matches that don't overlap, ends exclusive."""
    pattern = F.lit(kind.pattern)
    gaps = F.split(text, kind.pattern, -1)
    pieces = F.arrays_zip(
        gaps.alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.slice(F.split(text, kind.pattern, -1), F.lit(2), F.lit(2**31 - 1)).alias("after"),
    )

    def step(state: Column, piece: Column) -> Column:
        before, match, after = piece["before"], piece["match"], piece["after"]
        start = state["at"] + F.char_length(before)
        end = start + F.coalesce(F.char_length(match), F.lit(0))
        nearby = F.lower(F.concat_ws(" ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))))
        score = F.lit(kind.score) + F.when(nearby.rlike(kind.context), CONTEXT_GAIN).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        found = F.when(match.isNotNull() & kind.confirm(match), F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("found"))
    spans = F.aggregate(pieces, start, step, lambda state: F.filter(state["found"], lambda s: s["score"] >= MIN_SCORE))
    return F.when(F.contains(text, F.lit(kind.needs)), spans).otherwise(F.array().cast(SPANS)) if kind.needs else spans


def personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS
) -> DataFrame:
    """Each document's id and ``spans``: kind, start, end (code points) and score, by kind and start.

    A null text counts as empty and has no spans.  Spans of different kinds may
    overlap; a match that fails its check is dropped and not tried again from a
    later start.  Other columns of ``docs`` are ignored.  An empty table gives
    an empty result.
    """
    text = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    return text.select("doc_id", F.concat(*[find_spans(F.col("text"), kind) for kind in kinds]).alias("spans"))
