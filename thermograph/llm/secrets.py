"""Find credentials in texts: known formats, and strings that look random.

Known formats are named values (``password = ...``), cloud access keys and long
hexadecimal strings. Anything else is judged by its characters: a window slides over
each candidate string, and the string counts as a secret if the Shannon entropy of some
window reaches the limit of its character class. Each step of the window changes two
character counts, so the entropy is carried on rather than computed anew.
Strings that an allow-list pattern matches are passed over.

Everything is column expressions over built-in functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MARK, STAND_IN = "\x01", "\x02"
SPAN_TYPE = "array<struct<start:int,kind:int,stop:int>>"
KINDS = ("assign", "access", "hex", "random")


@dataclass(frozen=True)
class RandomStrings:
    """A class of candidates: strings that ``pattern`` matches are secrets if a
    window of ``window`` characters has ``bits`` of entropy or more."""

    pattern: str
    window: int
    bits: float


# Candidates need digits beside letters, which prose and names rarely mix.
RANDOM_CLASSES = (
    RandomStrings(r"(?<![A-Za-z0-9])(?=[A-F]*[0-9])(?=[0-9]*[A-F])[0-9A-F]{24,}(?![A-Za-z0-9])", 24, 3.0),
    RandomStrings(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?=[0-9A-Z+/_-]*[a-z])"
                  r"[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])", 20, 3.8),
    # Strings of one case; 99 of 100 random ones reach these limits.
    RandomStrings(r"(?<![A-Za-z0-9])(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}(?![A-Za-z0-9])", 20, 3.4),
    RandomStrings(r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{24,}(?![A-Za-z0-9])", 24, 3.5),
)
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"  # UUIDs
    r"|example|sample|placeholder|x{6}|0{8}|123456789"  # values that stand for a secret
    r"|^[a-z]+([/_-][a-z]+)*[/_-]?[0-9]{1,8}$"  # numbered paths and names
    r"|(?-i:^[a-z]*[0-9]{2,8}[a-z]*$)"  # words run together around a number
)


def _matches(text: Column, pattern: str, kind: int, keep) -> Column:
    """Places of the leftmost non-overlapping matches that ``keep`` accepts, in
    characters. Matches are fenced by a mark, so that lengths add up to places."""
    parts = F.split(F.regexp_replace(text, pattern, MARK + "$0" + MARK), MARK)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("hit"), F.array().cast(SPAN_TYPE).alias("found"))

    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.length(part)
        span = F.struct(seen["at"].alias("start"), F.lit(kind).alias("kind"), end.alias("stop"))
        return F.struct(end.alias("at"), (~seen["hit"]).alias("hit"), F.when(
            seen["hit"] & keep(part), F.concat(seen["found"], F.array(span))).otherwise(seen["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, step)["found"]).otherwise(F.array().cast(SPAN_TYPE))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def highest_entropy(value: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window``
    (255 at most) consecutive characters; of the whole if it is shorter.

    Characters go by their places in the string's alphabet. Their counts in the window are
    the characters of a second string, in which each step of the window changes two.
    """
    weight = lambda n: n * math.log2(n) if n else 0.0
    gains = F.array(*[F.lit(weight(n + 1) - weight(n)) for n in range(window)])

    def least_weight(codes: Column, alphabet: Column) -> Column:
        width = F.least(F.lit(window), F.size(codes))
        # A positive number enters the window, a negative one leaves it.
        moves = F.flatten(F.transform(codes, lambda c, i: F.when(
            i >= width, F.array(-F.get(codes, i - width), c)).otherwise(F.array(c))))
        start = F.struct(F.repeat(F.lit("\0"), F.size(alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                         F.lit(0).alias("entered"), F.lit(float("inf")).alias("least"))

        def move(seen: Column, code: Column) -> Column:
            place, enters = F.abs(code), code > 0
            count = F.ascii(F.substring(seen["counts"], place, F.lit(1)))
            total = seen["sum"] + F.when(enters, F.get(gains, count)).otherwise(-F.get(gains, count - 1))
            entered = seen["entered"] + enters.cast("int")
            return F.struct(
                F.overlay(seen["counts"], F.chr(count + F.when(enters, 1).otherwise(-1)), place, F.lit(1)).alias("counts"),
                total.alias("sum"), entered.alias("entered"),
                F.when(enters & (entered >= width), F.least(seen["least"], total)).otherwise(seen["least"]).alias("least"))

        return F.log2(width.cast("double")) - F.aggregate(moves, start, move)["least"] / width

    def by_alphabet(chars: Column) -> Column:
        return _bound(F.array_distinct(chars), lambda alphabet: _bound(
            F.transform(chars, lambda c: F.array_position(alphabet, c).cast("int")), lambda codes: least_weight(codes, alphabet)))

    return _bound(F.split(value, ""), by_alphabet)


def secret_spans(text: Column, classes: tuple[RandomStrings, ...] = RANDOM_CLASSES, allowed: str = ALLOWED) -> Column:
    """array<struct<start, kind, stop>> of all secrets in ``text``, by start.

    Places count characters, ``stop`` is exclusive and ``kind`` is a place in
    ``KINDS``. Known formats are found first; a random string is added where it
    overlaps none of them. A null or empty text has none.
    """
    text = F.translate(F.coalesce(text, F.lit("")), MARK, STAND_IN)
    known = F.concat(
        _matches(text, ASSIGNED, 0, lambda x: F.length(F.regexp_extract(x, ASSIGNED, 2)) >= 6),
        _matches(text, "AKIA[A-Z0-9]{16,}", 1, lambda x: F.lit(True)),
        _matches(text, "[0-9a-f]{24,}", 2, lambda x: F.lit(True)))
    random = F.concat(*(_matches(text, c.pattern, 3, lambda x, c=c: ~x.rlike(allowed) & (
        highest_entropy(x, c.window) >= c.bits)) for c in classes))
    apart = F.filter(random, lambda r: ~F.exists(known, lambda k: (k["start"] < r["stop"]) & (r["start"] < k["stop"])))
    return F.array_sort(F.array_distinct(F.concat(known, apart)))


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(seen: Column, span: Column) -> Column:
        fresh = F.concat(seen["parts"], F.array(
            F.substring(text, seen["at"] + 1, span["start"] - seen["at"]), F.lit(mask)))
        return F.struct(F.greatest(seen["at"], span["stop"]).alias("at"), F.when(
            span["start"] >= seen["at"], fresh).otherwise(seen["parts"]).alias("parts"))

    masked = F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def span_text(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
