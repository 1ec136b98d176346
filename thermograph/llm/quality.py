"""Quality measures of texts, and rules whose risk of rejecting good texts is bounded.

A rule rejects a document whose measure lies above a cutoff. Which cutoff, labelled
documents decide: for each stratum (such as a language) and rule, the candidates are tried
against the documents labelled good. A cutoff qualifies if so few of them are rejected
that, with a true rejection rate at the limit, so few would turn up with a
probability of at most ``doubt`` over all tests taken together (exact binomial tail,
Bonferroni's correction). The lowest qualifying cutoff is used. So with a
confidence of 1 - ``doubt``, no stratum loses more than ``limit`` of its good documents.

Everything is DataFrame operations and built-in functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class RiskLimits:
    """``cutoffs`` lists, for each rule, the values to try. ``limit`` is the share of
    good documents that all rules together may reject in a stratum."""

    limit: float = 0.05
    doubt: float = 0.05
    cutoffs: dict[str, tuple[float, ...]] = field(default_factory=lambda: {
        "symbol_share": (0.01, 0.02, 0.05, 0.1, 0.2, 0.4),
        "repeat_share": (0.05, 0.1, 0.15, 0.2, 0.25),
        "line_repeat_share": (0.005, 0.01, 0.02, 0.05, 0.1, 0.2),
    })


def measure(docs: DataFrame) -> DataFrame:
    """Add word_chars, n_words, n_symbols, n_dup_lines and n_repeat_words to ``docs``
    (text); columns of these names are replaced. A null text has no words.

    Words are runs without white space. n_repeat_words counts the words in eight-word
    windows that occur twice or more in the text; windows are compared by
    64-bit hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = (docs.withColumn("_words", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE)))
             .withColumn("_lines", lines))
    hashed = (split.withColumn("n_words", F.size("_words").cast("long"))
              .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
              .withColumn("n_symbols", F.regexp_count("text", F.lit(r"[#*$%&|<>]")))
              .withColumn("n_symbols", F.coalesce("n_symbols", F.lit(0)).cast("long"))
              .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
              .withColumn("_words", F.transform("_words", lambda w: F.xxhash64(w))))
    runs = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW_WORDS),
                       lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW_WORDS))))
    return (hashed.withColumn("_runs", F.when(F.size("_words") >= WINDOW_WORDS, runs).otherwise(F.array().cast("array<bigint>")))
            .withColumn("n_repeat_words", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), _covered(F.col("_runs")))
                        .otherwise(0).cast("long"))
            .drop("_words", "_lines", "_runs"))


def _covered(runs: Column) -> Column:
    """Words in windows whose hash occurs more than once."""
    placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # Pairs of neighbours with one hash, each with the next window's start, in text order.
    marked = F.zip_with(placed, F.slice(placed, 2, F.size(placed)), lambda a, b: F.when(
        a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(marked, lambda x: x.isNotNull()))))
    gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(
        F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _log_factorial(n: Column) -> Column:
    """ln n!, from Stirling's series for n + 10."""
    x = n + 10.0
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return series - reduce(lambda a, b: a + b, [F.log(n + float(k)) for k in range(1, 11)])


def binomial_tail(found: Column, tried: Column, rate: float) -> Column:
    """Probability of at most ``found`` hits in ``tried`` tries at ``rate``; 1 where
    ``found`` reaches the expected number.

    Below the mean, terms fall at least as fast as a normal curve's, so the sum ends
    12 standard deviations down.
    """
    found, tried = found.cast("double"), tried.cast("double")
    top = F.exp(_log_factorial(tried) - _log_factorial(found) - _log_factorial(tried - found)
                + found * math.log(rate) + (tried - found) * math.log(1 - rate))
    steps = F.least(found, F.ceil(12 * F.sqrt(tried * rate * (1 - rate))) + 40).cast("int")
    start = F.struct(top.alias("term"), top.alias("sum"))

    def add(seen: Column, i: Column) -> Column:
        k = found - i + 1
        term = seen["term"] * k * (1 - rate) / ((tried - k + 1) * rate)
        return F.struct(term.alias("term"), (seen["sum"] + term).alias("sum"))

    below = F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    return F.when(found < tried * rate, F.aggregate(below, start, add)["sum"]).otherwise(1.0)


def _shares() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / words, "line_repeat_share": F.col("n_dup_lines") / words}


def certified_cutoffs(good: DataFrame, stratum: str, limits: RiskLimits) -> DataFrame:
    """(stratum, max_<rule> for each rule): the lowest cutoff that qualifies on the
    measured documents ``good``, null where none does."""
    share, tests = _shares(), [(rule, cut) for rule, cuts in limits.cutoffs.items() for cut in cuts]
    counts = good.groupBy(stratum).agg(F.count("*").alias("tried"), *(
        F.count(F.when(share[rule] > cut, 1)).alias(f"over_{i}") for i, (rule, cut) in enumerate(tests)))
    # One row for each stratum, so a single window over them stays small.
    counts = counts.withColumn("tests", len(tests) * F.count("*").over(Window.partitionBy(F.lit(0))))
    rate = limits.limit / len(limits.cutoffs)
    qualified = lambda i, cut: F.when(
        binomial_tail(F.col(f"over_{i}"), F.col("tried"), rate) <= limits.doubt / F.col("tests"), F.lit(cut))
    return counts.select(stratum, *(
        F.array_min(F.array(*(qualified(i, cut) for i, (of, cut) in enumerate(tests) if of == rule))).alias(f"max_{rule}")
        for rule in limits.cutoffs))


def judge(measured: DataFrame, labels: DataFrame, stratum: str, limits: RiskLimits | None = None,
          within: Column | None = None) -> DataFrame:
    """Add ``passes`` to ``measured`` (doc_id, a stratum column and what ``measure`` adds).

    ``labels`` has doc_id and quality (1: good); of repeated labels the lowest counts.
    ``within`` narrows the documents that the rules are meant for. Null is a
    stratum of its own. A stratum without enough labelled documents rejects none.
    ``measured`` is read twice; hand over a written or checkpointed table.
    """
    limits = limits or RiskLimits()
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id")
    known = measured.filter(within if within is not None else F.lit(True)).join(good, "doc_id", "left_semi")
    cutoffs = certified_cutoffs(known, stratum, limits).withColumnRenamed(stratum, "_of")
    share = _shares()
    over = reduce(lambda a, b: a | b, [
        F.coalesce(share[rule] > F.col(f"max_{rule}"), F.lit(False)) for rule in limits.cutoffs])
    return (measured.join(cutoffs, measured[stratum].eqNullSafe(cutoffs["_of"]), "left")
            .select(*measured.columns, (~over).alias("passes")))
