"""Token counts of texts without encoding them.

Pre-tokens follow the long tail of natural language: few make up most of a corpus. Each
distinct one is cut into pieces once, and a document's count is the sum of its
pre-tokens' piece counts, weighted by how often it has them. Ids are never
materialised.

The most frequent pre-tokens, a fixed number of them, go to every executor and are summed where
the text is read; only the rare ones are joined by a shuffle. That way no frequent
pre-token gathers rows from the whole corpus in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.bpe import tokenizer_of
from thermograph.llm.words import pieces

FREQUENT = 50_000
HELD_WORDS = 400_000  # distinct pre-tokens that a task counts before it passes them on


def count_tokens(docs: DataFrame, spec: str, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs`` (doc_id, text).

    ``spec`` is the text of a vocabulary file. A null or empty text has no tokens.
    ``frequent`` bounds the table that is sent to every executor.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(spec)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen = tokenizer_of(vocabulary.value), Counter()
        for part in (p for b in batches for p in pieces(b, "text")):
            for text in part.column("text").to_pylist():
                seen.update(tokenizer.pre_tokens(text or ""))
            if len(seen) > HELD_WORDS:
                yield _table(seen)
                seen = Counter()
        yield _table(seen)

    def cut(words: pa.Array) -> pa.Array:
        sizes = [len(ids) // 4 for ids in tokenizer_of(vocabulary.value).pieces(words.to_pylist())]
        return pa.array(sizes, pa.int64())

    known = (docs.select("text").mapInArrow(frequencies, "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("n"))
             .select("word", "n", F.arrow_udf(cut, "long")("word").alias("pieces")).checkpoint())
    top = known.orderBy(F.desc("n"), "word").limit(frequent).checkpoint().toPandas()
    head = context.broadcast(dict(zip(top["word"], top["pieces"].tolist(), strict=True)))

    def per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sizes = tokenizer_of(vocabulary.value), head.value
        for part in (p for b in batches for p in pieces(b, "text")):
            sums, rest = [], []
            for text in part.column("text").to_pylist():
                words = tokenizer.pre_tokens(text or "")
                own = [sizes.get(w) for w in words]
                missing = Counter(w for w, n in zip(words, own, strict=True) if n is None)
                sums.append(sum(n for n in own if n))
                rest.append([{"word": w, "times": n} for w, n in missing.items()])
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_bytes": part.column("n_bytes"), "n_frequent": pa.array(sums, pa.int64()),
                "rare": pa.array(rest, pa.list_(pa.struct({"word": pa.string(), "times": pa.int64()})))})

    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    rows = (texts.mapInArrow(per_text, "doc_id long, n_bytes long, n_frequent long, rare array<struct<word:string,times:long>>")
            .withColumn("row", F.monotonically_increasing_id()))
    # What belongs to the text as a whole travels once, with a word of its own that
    # matches nothing and counts as one piece for each frequent token.
    part = lambda word, times, doc_id, n_bytes: F.struct(
        word.alias("word"), times.alias("times"), doc_id.alias("doc_id"), n_bytes.alias("n_bytes"))
    none = F.lit(None).cast("long")
    whole = part(F.concat(F.lit("\x00"), "row"), F.col("n_frequent"), F.col("doc_id"), F.col("n_bytes"))
    parts = F.concat(F.array(whole), F.transform("rare", lambda x: part(x["word"], x["times"], none, none)))
    return (rows.select("row", F.explode(parts).alias("part")).select("row", "part.*")
            .join(known.select("word", "pieces"), "word", "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                 F.sum(F.col("times") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"))
            .select("doc_id", "n_bytes", "n_tokens"))


def _table(seen: Counter) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(list(seen), pa.string()), "n": pa.array(np.fromiter(seen.values(), np.int64, len(seen)))})
