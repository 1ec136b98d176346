"""Rearrange texts so that a model learns to fill in their middle.

A text is cut between units (lines, unless told otherwise) into prefix, middle and suffix,
and put together again with a marker before each part: prefix first (``psm``) or suffix
first (``spm``), the middle always last. One match of the repeated unit over the whole text
keeps the end of every repetition; their number and the two cuts are read from it.

Where a text is cut, and which form it gets, follows from a hash of its key, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"
MARKERS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 from the hash of a seed and a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def cutter(unit: str = LINE):
    """A function from a text and two numbers to its count of units and the two places,
    in characters, where the numbers cut it. A null text is empty.

    ``unit`` is a pattern that must match every text when repeated.
    """
    @F.arrow_udf("n long, start long, stop long")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        units = regex.compile(f"({unit})*")

        def cuts() -> Iterator[tuple[int, int, int]]:
            for text, a, b in zip(texts, first.to_pylist(), second.to_pylist(), strict=True):
                ends = [0, *units.fullmatch(text.as_py() or "").ends(1)]
                yield len(ends) - 1, *sorted((ends[a % len(ends)], ends[b % len(ends)]))

        columns = zip(*cuts(), strict=True) if len(texts) else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "start", "stop"])

    return cut


def _check(markers: tuple[str, str, str]) -> None:
    """Refuse markers of which one could be seen where a part of the text meets another."""
    for a in markers:
        for b in markers:
            if (a is not b and a in b) or any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)))):
                raise ValueError(f"markers {a!r} and {b!r} overlap")


def fill_in_middle(docs: DataFrame, key: Column, seed: int = 7, percent: int = 100, percent_spm: int = 50,
                   unit: str = LINE, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``docs`` with a column ``infilling``: struct<n, form, prefix_chars, middle_chars, output>.

    ``percent`` of the texts are rearranged, and ``percent_spm`` of these put the suffix
    first. The others, empty or null texts and those that hold a marker stay as they are:
    their form is ``plain`` and their part lengths are null. ``key`` is a string that tells
    documents apart; rows with equal keys and texts are cut alike, null keys as empty ones.
    A column ``infilling`` of ``docs`` is replaced; all others stay.
    """
    _check(markers)
    text = F.coalesce("text", F.lit(""))
    first, second, chance, order = _draws(F.coalesce(key, F.lit("")), seed)
    plain = (text == "") | (chance % 100 >= percent)
    for marker in markers:
        plain = plain | F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(order % 100 < percent_spm, "spm").otherwise("psm")
    cut = F.col("infilling")
    at = lambda c: cut[c].cast("int")
    prefix, middle = F.substring(text, F.lit(1), at("start")), F.substring(text, at("start") + 1, at("stop") - at("start"))
    suffix = F.substring(text, at("stop") + 1, F.length(text))
    before, after, within = map(F.lit, markers)
    output = (F.when(form == "plain", text)
              .when(form == "psm", F.concat(before, prefix, after, suffix, within, middle))
              .otherwise(F.concat(after, suffix, before, prefix, within, middle)))
    shown = lambda c: F.when(form != "plain", c)
    return docs.withColumn("infilling", cutter(unit)("text", first, second)).withColumn("infilling", F.struct(
        cut["n"].alias("n"), form.alias("form"), shown(cut["start"]).alias("prefix_chars"),
        shown(cut["stop"] - cut["start"]).alias("middle_chars"), output.alias("output")))


def restore(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    def part(marker: str) -> Column:
        rest = F.split_part(output, F.lit(marker), F.lit(2))
        for other in markers:
            rest = rest if other == marker else F.split_part(rest, F.lit(other), F.lit(1))
        return rest

    before, after, within = markers
    return F.when(form == "plain", output).otherwise(F.concat(part(before), part(within), part(after)))
