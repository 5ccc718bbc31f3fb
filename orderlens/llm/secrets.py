"""Secrets in texts: passwords and tokens by their form, and other strings by their randomness.

Everything is built from Spark's own string and array functions.  Positions
are code points, counted from the texts between the matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
"""Characters in an entropy window."""

CLASSES = (("^[0-9A-Fa-f]+$", 3.0), ("^(?:[0-9a-z_=-]+|[0-9A-Z_=-]+)$", 3.5), ("", 3.8))
"""Character classes, narrowest first, with the bits per character from which a window of each counts as random."""

ALLOWED = (r"(?i)example|placeholder|changeme|redacted|dummy|xxxx", r"(?i)0123456789|123456789|abcdefghij", r"^(?i:sha(?:256|384|512)-)")
"""Strings with any of these are harmless: documentation, counting sequences, and checksums that web pages publish."""

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SPAN = "struct<start:int,kind:int,end:int>"


def _span(start: Column, kind: int, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(kind).alias("kind"), end.cast("int").alias("end"))


def _matches(text: Column, pattern: str, spans: Callable[[Column, Column], Column]) -> Column:
    """The spans that ``spans(match, start)`` makes of each match of ``pattern``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        return F.struct(
            (start + F.length(pair["match"])).alias("at"),
            F.concat(state["spans"], spans(pair["match"], start)).alias("spans"),
        )

    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("match"))
    total = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.size(found) > 0, total).otherwise(none)


def _where(condition: Column, *spans: Column) -> Column:
    return F.when(condition, F.array(*spans)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _random_part(match: Column) -> Column:
    """From the first to the last random window of a string, as struct(first, last); NULL values if there is none.

    Moving the window by a character changes two counts, and with them the sum of c * log2(c)
    over all counts c, from which the entropy follows.
    """
    letters = F.transform(F.split(match, ""), lambda c: F.instr(F.lit(_ALPHABET), c) - 1)
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(match.rlike(pattern), bits).otherwise(least)

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def fold(letters: Column) -> Column:
        def move(state: Column, i: Column) -> Column:
            new, old = letters[i], F.when(i >= WINDOW, letters[F.greatest(i - WINDOW, F.lit(0))]).otherwise(-1)
            counts = state["counts"]
            gained = F.when(new == old, 0.0).otherwise(weight(counts[new] + 1) - weight(counts[new]))
            lost = F.when((new == old) | (old < 0), 0.0).otherwise(weight(counts[F.greatest(old, F.lit(0))]) - weight(counts[F.greatest(old, F.lit(0))] - 1))
            total = state["total"] + gained - lost
            random = (i >= WINDOW - 1) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= least)
            return F.struct(
                F.transform(counts, lambda c, k: c + (k == new).cast("int") - (k == old).cast("int")).alias("counts"),
                total.alias("total"),
                F.when(state["first"].isNull() & random, i - WINDOW + 1).otherwise(state["first"]).alias("first"),
                F.when(random, i + 1).otherwise(state["last"]).alias("last"),
            )

        nothing = F.lit(None).cast("int")
        start = F.struct(
            F.array_repeat(F.lit(0), len(_ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), nothing.alias("first"), nothing.alias("last")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(letters) - 1), start, move, lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))

    return F.transform(F.array(letters), fold)[0]


def _uncovered(random: Column, known: Column) -> Column:
    """The parts of a random span that none of the ``known`` spans, in order of start, covers.

    Less than a window in front of an assignment is the rest of its name, as in ``my_password=``.
    """

    def cut(state: Column, span: Column) -> Column:
        end = F.least(span["start"], random["end"])
        least = F.when((span["kind"] == 0) & (span["start"] < random["end"]), WINDOW).otherwise(1)
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.concat(state["parts"], _where(end - state["at"] >= least, _span(state["at"], 3, end))).alias("parts"),
        )

    start = F.struct(random["start"].alias("at"), F.array().cast(f"array<{_SPAN}>").alias("parts"))
    return F.aggregate(known, start, cut, lambda s: F.concat(s["parts"], _where(s["at"] < random["end"], _span(s["at"], 3, random["end"]))))


def find_secrets(text: Column, entropy: bool = True) -> Column:
    """Spans of secrets in a whole text, as array<struct<start, kind, end>> in order of start and kind.

    ``kind`` is an index of ``KINDS``; ``end`` is exclusive.  Random strings (``entropy``) that match
    none of ``ALLOWED`` are reported as far as no span of the other kinds covers them.
    NULL and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))

    def assigned(match: Column, start: Column) -> Column:
        return _where(F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 12, _span(start, 0, start + F.length(match)))

    known = F.concat(
        _matches(text, ASSIGNMENT, assigned),
        _matches(text, ACCESS_KEY, lambda match, start: F.array(_span(start, 1, start + F.length(match)))),
        _matches(text, HEX_RUN, lambda match, start: F.array(_span(start, 2, start + F.length(match)))),
    )
    if not entropy:
        return F.sort_array(known)

    def random(match: Column, start: Column) -> Column:
        mixed = match.rlike("[0-9]") & match.rlike("[A-Za-z]")
        for pattern in ALLOWED:
            mixed &= ~match.rlike(pattern)
        part = F.transform(F.array(_random_part(match)), lambda p: F.when(p["first"].isNotNull(), _span(start + p["first"], 3, start + p["last"])))
        return F.when(mixed, F.filter(part, lambda p: p.isNotNull())).otherwise(F.array().cast(f"array<{_SPAN}>"))

    def merge(found: Column) -> Column:
        apart = F.flatten(F.transform(found["random"], lambda r: _uncovered(r, found["known"])))
        return F.sort_array(F.concat(found["known"], apart))

    return F.transform(F.array(F.struct(F.sort_array(known).alias("known"), _matches(text, CANDIDATE, random).alias("random"))), merge)[0]


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with each span, or stretch of overlapping spans, replaced by ``mark``."""

    def cut(state: Column, span: Column) -> Column:
        ahead = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        piece = F.when((span["start"] >= state["at"]), F.concat(ahead, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["done"], piece).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    whole = F.aggregate(spans, start, cut, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
