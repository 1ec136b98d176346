"""Drop lines that many documents repeat, such as menus, licences and footers.

Of a line that enough documents have, only the copies in the last of them (by id) stay.
Hashes of lines are dealt out by range and sorted by document and position within it; a walk
through each range meets a line's documents in order, so that the first one met keeps the
line. What comes back to the documents is no text but a bitmap of the lines to drop, without
its empty words.

A line may fill a large part of a corpus. The few lines with more copies than a task should
hold are counted with partial sums and looked up where they are, without being dealt out.

Everything is DataFrame operators and built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.session import new_work_dir

MIN_CHARS = 40
MIN_DOCS = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
# A line is looked up rather than dealt out if it has this many copies, and one in this many of all.
BUSY, BUSY_SHARE = 1_000, 1_000_000


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _identified(docs: DataFrame) -> DataFrame:
    """Texts with an id and a hash of their content; missing ids come before all others."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"),
                       F.xxhash64(text).alias("content"))


def frequent_lines(lines: DataFrame, min_docs: int, busy: int) -> DataFrame:
    """Places of all ``lines`` (key, id, content, at) to drop: those whose key ``min_docs``
    documents have, but for the last document."""
    most, doc = max(busy, lines.count() // BUSY_SHARE), F.struct("id", "content")
    # At most BUSY_SHARE keys have so many copies, so these tables are small.
    hot = lines.groupBy("key").count().filter(F.col("count") > most).select("key")
    settled = (lines.join(F.broadcast(hot), "key").select("key", "id", "content").distinct()
               .groupBy("key").agg(F.count("*").alias("docs"), F.max(doc).alias("keeper"))
               .filter(F.col("docs") >= min_docs))
    looked_up = lines.join(F.broadcast(settled), "key").filter(doc < F.col("keeper"))
    met = Window.partitionBy("key").orderBy(F.desc("id"), F.desc("content"))
    walked = (lines.join(F.broadcast(hot), "key", "left_anti")
              .repartitionByRange("key").sortWithinPartitions("key", F.desc("id"), F.desc("content"), "at")
              .withColumn("place", F.dense_rank().over(met))
              .withColumn("docs", F.max("place").over(Window.partitionBy("key")))
              .filter((F.col("docs") >= min_docs) & (F.col("place") > 1)))
    return looked_up.select("id", "content", "at").unionAll(walked.select("id", "content", "at"))


def _without(lines: Column, bitmap: Column) -> Column:
    """``lines`` but for those whose bits are set: the stretches between them, joined."""
    bits = lambda w: F.filter(F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.when(
        F.getbit(w["bits"], b) == 1, w["word"] * 64 + b)), lambda at: at.isNotNull())
    gone = F.flatten(F.transform(F.array_sort(bitmap), bits))
    opens, closes = F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(F.size(lines)))
    return F.flatten(F.zip_with(opens, closes, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def drop_frequent_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        busy: int = BUSY) -> DataFrame:
    """Drop lines of ``min_chars`` characters or more that ``min_docs`` documents have,
    but for those of the document with the greatest id. Lines are compared without white
    space at their ends and without regard to the case of A-Z.

    Returns a row per input row: doc_id, n_lines (before), n_dropped and text (the lines that
    stay). A null text counts as one empty line, like an empty one. Documents without an
    id come before all others; those that share an id follow their texts' hashes, and
    repeated rows count as one document and keep the same lines. ``busy`` changes no result.
    """
    texts, spark = _identified(docs), docs.sparkSession
    path = new_work_dir(spark, "lines")
    key = line_key(F.col("line"))
    (texts.select("id", "content", F.posexplode(F.split("text", "\n")).alias("at", "line"))
     .select("id", "content", "at", key.alias("line")).filter(F.char_length("line") >= min_chars)
     .select(F.xxhash64("line").alias("key"), "id", "content", "at").write.parquet(path))
    # Repeated rows name the same lines; bit_or leaves one bit of them.
    bitmaps = (frequent_lines(spark.read.parquet(path), min_docs, busy)
               .groupBy("id", "content", F.shiftright("at", 6).alias("word"))
               .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))
               .groupBy("id", "content").agg(F.collect_list(F.struct("word", "bits")).alias("bitmap")))
    lines = F.split("text", "\n")
    kept = F.when(F.col("bitmap").isNull(), lines).otherwise(_without(lines, F.col("bitmap")))
    dropped = F.aggregate("bitmap", F.lit(0).cast("long"), lambda n, w: n + F.bit_count(w["bits"]))
    return texts.join(bitmaps, ["id", "content"], "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), F.coalesce(dropped, F.lit(0).cast("long")).alias("n_dropped"),
        F.array_join(kept, "\n").alias("text"))
