"""Nearest neighbours by inner product, over an inverted multi-index.

Vectors are cut into two halves, each with a small codebook of its own; a pair of codes
names a cell, so k + k centroids make k x k cells. A query scores the centroids of both
halves and visits cells in the order of the summed scores, with a heap over the
pairs, until the visited cells hold a given share of all vectors. What they hold is ranked
by exact inner products.

Cells are packed into slots of bounded size, and a large cell, such as that of a vector
with many copies, is split over several. Queries are dealt into blocks of bounded size too.
A task compares the queries of one block that visit a slot with the slot's vectors and
returns the best of each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IndexSettings:
    """``sample`` bounds the vectors that codebooks are fitted on (those with the
    smallest hashes of their ids); all vectors are indexed. ``visit`` is the share of them
    that a query looks at: unclustered vectors need more than half for a recall of 0.9.
    A task compares about ``block_queries`` with ``slot_vectors``."""

    codes: int = 32
    sample: int = 20_000
    visit: float = 0.65
    slot_vectors: int = 8192
    block_queries: int = 8192


def codebook(vectors: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``vectors`` by k-means from evenly spaced starts."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(codes, len(vectors))).astype(int)].copy()
    for _ in range(rounds):
        code = nearest_code(vectors, centres)
        counts = np.bincount(code, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, code, vectors)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest_code(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (2 * vectors @ centres.T - (centres ** 2).sum(axis=1)).argmax(axis=1)


def visited_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by falling sum of their halves' scores, until they hold ``wanted``
    vectors. ``sizes`` has the number of vectors of each pair of codes."""
    a, b = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, cells, held = [(-(left[a[0]] + right[b[0]]), 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        if sizes[a[i], b[j]]:
            cells.append(int(a[i]) * len(b) + int(b[j]))
            held += int(sizes[a[i], b[j]])
        # Each pair is reached once: along a row, and down the first column.
        if j + 1 < len(b):
            heapq.heappush(heap, (-(left[a[i]] + right[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(left[a[i + 1]] + right[b[0]]), i + 1, 0))
    return cells


def best_matches(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, own: int, k: int):
    """Ids and exact scores of the ``k`` best rows but the query's own; ties go to
    the smaller id. ``rough`` has scores that may be off by rounding."""
    rows = np.flatnonzero((rough > -np.inf) & (ids != own))
    if len(rows) > k:
        least = np.partition(rough[rows], len(rows) - k)[len(rows) - k]
        rows = rows[rough[rows] >= least - 1e-9 * max(1.0, abs(least))]
    scores = (vectors[rows] * query).sum(axis=1)
    order = np.lexsort((ids[rows], -scores))[:k]
    return ids[rows[order]], scores[order]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(-1, width)


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 20, settings: IndexSettings | None = None) -> DataFrame:
    """The ``k`` nearest rows of each row of ``vectors`` (vec_id, embedding) for which
    ``asks``, a condition on vec_id, holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product. Rows take no part if
    their id or vector is null, if a component is null or not finite, if all are zero, or if
    the length is not the most common one. Of rows that share an id one counts.
    """
    settings = settings or IndexSettings()
    sound = F.exists("embedding", lambda x: x != 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.select("vec_id", F.col("embedding").cast("array<double>")).filter(F.col("vec_id").isNotNull() & sound)
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    widths = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, half = widths["width"], widths["width"] // 2
    usable = usable.filter(F.size("embedding") == width)
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.sample).select("embedding").toArrow()
    sample = _matrix(sample["embedding"], width)
    books = vectors.sparkSession.sparkContext.broadcast(
        (codebook(sample[:, :half], settings.codes), codebook(sample[:, half:], settings.codes)))
    shape = tuple(map(len, books.value))

    @F.arrow_udf("int")
    def cell(embeddings: pa.Array) -> pa.Array:
        own, (left, right) = _matrix(embeddings, width), books.value
        return pa.array((nearest_code(own[:, :half], left) * len(right) + nearest_code(own[:, half:], right)).astype(np.int32))

    indexed = usable.withColumn("cell", cell("embedding")).checkpoint()
    counts = np.zeros(shape[0] * shape[1], np.int64)
    for row in indexed.groupBy("cell").count().collect():  # at most codes x codes rows
        counts[row["cell"]] = row["count"]
    parts = np.maximum(-(-counts // settings.slot_vectors), 1)
    # Small cells share a slot; a large one fills several of its own.
    first = (np.cumsum(np.where(parts > 1, parts * settings.slot_vectors, counts)) - 1).clip(0) // settings.slot_vectors - parts + 1
    first = first.clip(0)
    wanted = max(int(np.ceil(settings.visit * counts.sum())), k + 1)  # its own vector is among them

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The slots that each query visits, with its cells in them."""
        left, right = books.value
        for batch in batches:
            own, rows = _matrix(batch.column("embedding"), width), []
            for i, (a, b) in enumerate(zip(own[:, :half] @ left.T, own[:, half:] @ right.T, strict=True)):
                slots: dict[int, list[int]] = {}
                for c in visited_cells(a, b, counts.reshape(shape), wanted):
                    for slot in range(first[c], first[c] + parts[c]):
                        slots.setdefault(slot, []).append(c)
                rows += [(i, slot, cells) for slot, cells in slots.items()]
            at = pa.array([i for i, _, _ in rows], pa.int64())
            yield pa.record_batch({
                "slot": pa.array([s for _, s, _ in rows], pa.int64()), "vec_id": batch.column("vec_id").take(at),
                "embedding": batch.column("embedding").take(at), "cells": pa.array([c for _, _, c in rows], pa.list_(pa.int32()))})

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(held) and len(asking):
            ids, cells, rows = held["vec_id"].to_numpy(), held["cell"].to_numpy(), _matrix(held["embedding"], width)
            queries = _matrix(asking["embedding"], width)
            for at in range(0, len(queries), 256):
                rough = queries[at:at + 256] @ rows.T
                for i, scores in enumerate(rough, at):
                    seen = np.isin(cells, asking["cells"][i].values.to_numpy())
                    own = asking["vec_id"][i].as_py()
                    found, exact = best_matches(queries[i], ids, rows, np.where(seen, scores, -np.inf), own, k)
                    out.append((np.full(len(found), own), found, exact))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    place = F.array(*map(F.lit, first.tolist())), F.array(*map(F.lit, parts.tolist()))
    queries = indexed.filter(asks).select("vec_id", "embedding")
    blocks = max(-(-queries.count() // settings.block_queries), 1)
    dealt = indexed.select(
        (F.get(place[0], "cell") + F.pmod(F.xxhash64("vec_id"), F.get(place[1], "cell"))).alias("slot"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "embedding", "cell")
    routed = queries.mapInArrow(route, "slot long, vec_id long, embedding array<double>, cells array<int>").withColumn(
        "block", F.pmod(F.hash("vec_id"), F.lit(blocks)))
    best = (routed.groupBy("slot", "block").cogroup(dealt.groupBy("slot", "block"))
            .applyInArrow(compare, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
