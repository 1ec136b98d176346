"""Mix sources to target weights by handing out equal blocks of words.

Sources share ``share`` times the corpus by their weights. No source gives more
than ``cap`` times its words; what it can't give goes to the others by weight.
Sainte-Lague apportionment turns the targets into whole blocks: each block goes to the
source with the highest quotient of target and odd divisor. A source's blocks are
apportioned to its shards in the same way. A shard lists its documents in a seeded
order and takes a run of blocks from a seeded start, after as many full
passes as its quota holds, so at most two of its documents are cut.

Everything is DataFrame operations. A source has about as many shards as a shard has
documents (both grow with the square root), so a source with most of
the rows still spreads over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mix:
    """``weights`` repeat over the sources in code-point order, null last."""

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    cap: float = 2.0
    block_words: int = 32
    seed: int = 17


def count_words(text: Column) -> Column:
    """Runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, within: list[str], votes: str, seats: str, order: list[str]) -> DataFrame:
    """Add ``quota``: whole seats for each row by the highest Sainte-Lague
    quotients, among the rows that agree in ``within``. ``seats`` is their sum;
    equal quotients go by ``order``. Rows without votes get none.

    Seats that every party is certain of are given at once, so only about two
    quotients a party are ranked, however many seats there are.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    total, rows = F.sum(votes).over(group), F.count("*").over(group)
    at = lambda seats_: F.when(F.col("all_votes") > 0, F.greatest(
        F.floor(F.col(votes) / F.col("all_votes") * seats_ + 0.5), F.lit(0))).otherwise(0).cast("long")
    bounded = (parties.withColumns({"all_votes": total.cast("double"), "all_rows": rows})
               .withColumn("sure", at(F.greatest(F.col(seats) - F.col("all_rows") / 2 - 1, F.lit(0))))
               .withColumn("most", at(F.col(seats) + F.col("all_rows") / 2 + 1)))
    next_seats = F.when(F.col("most") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("most")))
    ranked = (bounded.withColumn("left_over", F.col(seats) - F.sum("sure").over(group))
              .withColumn("seat", F.explode_outer(next_seats))
              .withColumn("quotient", F.col(votes) / (2 * F.col("seat") - 1)))
    place = F.row_number().over(group.orderBy(F.desc_nulls_last("quotient"), *order, "seat"))
    won = F.when(F.col("seat").isNotNull() & (place <= F.col("left_over")), 1).otherwise(0)
    keep = [c for c in parties.columns]
    return (ranked.withColumn("won", won).groupBy(*keep, "sure").agg(F.sum("won").alias("more"))
            .select(*keep, (F.col("sure") + F.col("more")).alias("quota")))


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Words to take from each row of ``sizes`` (source, source_size)."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*map(F.lit, mix.weights))
    most = F.col("source_size") * mix.cap
    whole = Window.partitionBy(F.lit(0))
    # Sources run out in the order of words per weight; each is checked against
    # what a unit of weight gets once all before it have given everything.
    before = whole.orderBy(most / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * mix.share - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    unit = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (sizes.withColumn("weight", F.get(weights, (F.row_number().over(order) - 1) % len(mix.weights)))
            .withColumn("unit", unit)
            .withColumn("open", most / F.col("weight") > F.col("unit"))
            .withColumn("unit", F.max(F.when(F.col("open"), F.col("unit"))).over(whole))
            .select("source", "source_size", F.when(F.col("open"), F.col("weight") * F.col("unit"))
                    .otherwise(most).alias("target")))


def mix_sources(docs: DataFrame, mix: Mix | None = None) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` has doc_id, text and source. Returns (row, size, source_size, target,
    taken, passes, cuts): ``row`` is the input row, ``passes`` how often the mix
    takes the whole document, and ``cuts`` the word ranges (start, stop) it takes
    once more. A null source is a source of its own. Documents without words are
    kept out of the mix. The same rows and seed give the same mix in any order.
    """
    mix = mix or Mix()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).select(
        "row", F.col("row.source").cast("string").alias("source"), count_words(F.col("row.text")).alias("size"),
        F.xxhash64(F.lit(mix.seed), "row.doc_id", "row.text").alias("draw"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), mix)
    seats = targets.withColumn("seats", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / mix.block_words))
    quotas = (apportion(seats, [], "target", "seats", ["source"])
              .withColumn("shards", F.ceil(F.sqrt(F.col("source_size") / 2000)) + 1)
              .select(F.col("source").alias("of"), "source_size", "target", "shards", F.col("quota").alias("blocks")))
    dealt = (rows.join(quotas, rows["source"].eqNullSafe(quotas["of"])).drop("of")
             .withColumn("shard", F.pmod("draw", "shards")))

    shards = apportion(dealt.groupBy("source", "shard", "blocks").agg(F.sum("size").alias("words")),
                       ["source"], "words", "blocks", ["shard"])
    start = F.pmod(F.xxhash64(F.lit(mix.seed), "source", "shard"), F.greatest("words", F.lit(1)))
    shards = (shards.withColumn("quota", F.least(F.col("quota") * mix.block_words, F.col("words") * mix.cap).cast("long"))
              .select(F.col("source").alias("of"), F.col("shard").alias("in"), "words", "quota",
                      (start - start % mix.block_words).alias("start")))

    before = Window.partitionBy("source", "shard").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = placed.join(shards, placed["source"].eqNullSafe(shards["of"]) & (placed["shard"] == shards["in"]))
    run = F.when(F.col("words") > 0, F.col("quota") % F.col("words")).otherwise(0)
    part = lambda low: F.struct(
        F.least(F.greatest(low - F.col("at"), F.lit(0)), "size").alias("start"),
        F.least(F.greatest(low + run - F.col("at"), F.lit(0)), "size").alias("stop"))
    # The run of blocks may pass the shard's end and go on from its beginning.
    cuts = F.filter(F.array(part(F.col("start") - F.col("words")), part(F.col("start"))), lambda c: c["stop"] > c["start"])
    return (placed.withColumn("passes", F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(0))
            .withColumn("cuts", cuts)
            .withColumn("taken", F.col("passes") * F.col("size") + F.aggregate(
                "cuts", F.lit(0).cast("long"), lambda s, c: s + c["stop"] - c["start"]))
            .select("row", "size", "source_size", "target", "taken", "passes", "cuts"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The documents of the mix: the rows given to ``mix_sources``, a whole copy
    for each pass and the cut parts, with white space between words as it was."""
    text = F.col("row.text")
    words = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    part = lambda c: F.when((c["start"] == 0) & (c["stop"] == F.col("size")), text).otherwise(
        F.array_join(F.slice(words, (c["start"] + 1).cast("int"), (c["stop"] - c["start"]).cast("int")), ""))
    copies = F.concat(F.array_repeat(text, F.col("passes").cast("int")), F.transform("cuts", part))
    return mixed.filter("taken > 0").select("row", F.explode(copies).alias("part")).select(
        F.col("row").withField("text", F.col("part")).alias("row")).select("row.*")
