"""Groups of documents that are linked by largely equal word shingles.

A document's set holds its distinct runs of five words, case folded for A-Z. Two
documents are linked when their sets' overlap is at least ``threshold`` of their
union; a group is everything that links reach.

Candidates come from MinHash tables. A table's key pairs one entry of a first
collection of small hashes with one of a second collection (tensoring), so m x m
tables cost 2 m small hashes per document rather than m x m large ones. What the
tables suggest is confirmed on full sets:

1. Documents with equal sets are one node from the start.
2. In each table bucket every node is compared with the bucket's smallest node:
   first with one such partner each, then, for nodes that found no link, with all.
3. Buckets that still hold several groups may hide links between other members.
   For those nodes an exact filter decides which groups to look through: with
   shingles ordered from rare to common, linked sets must share one among their
   rarest quarter. Text that many unrelated documents share is common and so
   suggests nothing.

No bucket is compared pair by pair, and no step needs a whole group in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from thermograph.llm.components import components
from thermograph.llm.words import LOWER_CASE, pieces, window_hashes, word_hashes

SHINGLE_WORDS = 5
SIDE = 14  # small hashes in each of the two collections
ROWS = 2  # MinHash values in a small hash
BLOCK = 256  # nodes that are compared with others side by side

_SEEDS = np.random.default_rng(20240229).integers(1, 2 ** 63, (2 * SIDE * ROWS, 2)).astype(np.uint64) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all five-word runs, repeats included, and each text's
    range in them; a shorter text is one shingle, a text without words has none."""
    words, bounds = word_hashes(texts, case=LOWER_CASE)
    length = np.diff(bounds)
    count = np.where(length >= SHINGLE_WORDS, length - SHINGLE_WORDS + 1, np.minimum(length, 1))
    ends = np.concatenate([[0], np.cumsum(count)])
    place = np.repeat(bounds[:-1] - ends[:-1], count) + np.arange(ends[-1])
    runs = np.append(window_hashes(words, SHINGLE_WORDS), np.zeros(SHINGLE_WORDS, np.uint64))[place]
    for i in np.flatnonzero((length > 0) & (length < SHINGLE_WORDS)):
        runs[ends[i]] = window_hashes(words[bounds[i]:bounds[i + 1]], int(length[i]))[0] ^ np.uint64(length[i])
    return runs, ends


def _node(own: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, node (a hash of the set) and its small hashes."""
    for batch in (piece for b in batches for piece in pieces(b, "text")):
        runs, ends = shingles(batch.column("text"))
        sets = [np.unique(runs[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        sizes = np.array([len(s) for s in sets])
        full, small = np.flatnonzero(sizes), np.zeros((len(sets), 2 * SIDE), np.uint64)
        if len(full):
            joined = np.concatenate(sets)
            first = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            for k in range(2 * SIDE):
                for add, factor in _SEEDS[k * ROWS:(k + 1) * ROWS]:
                    least = np.minimum.reduceat((joined ^ add) * factor, first)
                    small[full, k] = (small[full, k] ^ least ^ (least >> np.uint64(29))) * add + np.uint64(k)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n_shingles": pa.array(sizes, pa.int64()),
            "node": pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
            "small": pa.ListArray.from_arrays(
                pa.array(np.arange(len(sets) + 1) * 2 * SIDE, pa.int32()), pa.array(small.view(np.int64).ravel())),
        })


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, its sorted 64-bit shingles) of each text that has the expected set."""
    for batch in (piece for b in batches for piece in pieces(b, "text")):
        runs, ends = shingles(batch.column("text"))
        nodes, sets = [], []
        for a, b, node in zip(ends[:-1], ends[1:], batch.column("node").to_pylist(), strict=True):
            own = np.unique(runs[a:b])
            if _node(own) == node:
                nodes.append(node)
                sets.append(own.tobytes())
        yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "shingles": pa.array(sets, pa.binary())})


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of a node."""
    for batch in (b.slice(i, 64) for b in batches for i in range(0, b.num_rows, 64)):
        size = batch.column("size").to_numpy()
        own = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("shingles")]
        yield pa.record_batch({"node": pa.array(np.repeat(batch.column("node").to_numpy(), size)),
                               "size": pa.array(np.repeat(size, size)), "shingle": pa.array(np.concatenate(own))})


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""
    percent = round(100 * threshold)

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            shared = 0
            if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").filter(linked("set_a", "set_b")).select("a", "b")


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text).

    Returns a row per input row: doc_id, text_hash (``xxhash64`` of the text),
    n_shingles, component_id (the smallest doc_id of the group) and kept. That is true
    where component_id is the row's own id, or where the row has no id and is linked with
    no row that has one. A null or wordless text has no shingles and links with
    nothing. Rows that share an id are grouped by their own texts.
    """
    return (_rooted(docs, threshold)
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _rooted(docs: DataFrame, threshold: float) -> DataFrame:
    """Each row with the root and the smallest id of its group; both are null without shingles."""
    known = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _sketch, "doc_id long, text_hash long, n_shingles long, node long, small array<long>").checkpoint()
    nodes = known.filter("n_shingles > 0").groupBy("node", "n_shingles", "small").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("first"))
    nodes = nodes.select("node", "n_shingles", "small", F.col("first.doc_id").alias("first_id"),
                         F.col("first.text_hash").alias("first_text"))

    # Table keys, only from small hashes that more than one node has.
    halves = nodes.select("node", F.explode("small").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1")
    half_keys = (halves.join(shared, "half", "left_semi").groupBy("node").agg(F.collect_list("half").alias("halves"))
                 .join(nodes.select("node", "small", "n_shingles", "first_id", "first_text"), "node")
                 .select("node", "n_shingles", "first_id", "first_text",
                         F.array_intersect(F.slice("small", 1, SIDE), "halves").alias("left"),
                         F.array_intersect(F.slice("small", SIDE + 1, SIDE), "halves").alias("right"))
                 .filter("size(left) > 0 and size(right) > 0").checkpoint())

    def buckets(keys: DataFrame, *columns: str) -> DataFrame:
        rows = keys.select("node", *columns, "right", F.explode("left").alias("x"))
        return rows.select("node", *columns, "x", F.explode("right").alias("y")).select(
            F.xxhash64("x", "y").alias("key"), "node", *columns)

    tables = buckets(half_keys)
    pivots = tables.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("z")).filter("a <> z")
    pairs = (tables.join(pivots.select("key", "a"), "key").filter("a <> node")
             .groupBy("a", F.col("node").alias("b")).agg(F.count("*").alias("n")).checkpoint())

    candidates = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    ids = half_keys.join(candidates, "node", "left_semi").select("node", "first_id", "first_text")
    # An id can be missing or shared: a row is known by its text as well.
    own = docs["doc_id"].eqNullSafe(F.col("first_id")) & (F.xxhash64(docs["text"]) == F.col("first_text"))
    sets = (docs.select("doc_id", "text").join(ids, own).select("node", "text")
            .mapInArrow(_full_sets, "node long, shingles binary").checkpoint())

    first = pairs.groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", "b")
    links = _confirmed(first, sets, threshold).checkpoint()
    reached = links.select("b")
    others = (pairs.select("a", "b").join(reached, "b", "left_anti").join(
        first.withColumnRenamed("a", "tried"), "b").filter("a <> tried").select("a", "b"))
    links = links.union(_confirmed(others, sets, threshold)).checkpoint()

    groups = components(links)
    links = links.union(_late_links(half_keys, groups, buckets, sets, threshold))
    groups = components(links)

    ids = nodes.join(groups, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first_id")
    smallest = ids.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_node = ids.join(smallest, "root").select("node", "root", "component_id")
    return known.select("doc_id", "text_hash", "n_shingles", "node").join(of_node, "node", "left")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any other columns) without near copies:
    of each group the document with the smallest id stays, and of repeated rows one.
    Where ids are missing or shared, the hash of the text decides."""
    of = lambda name: F.col(f"_{name}")
    rows = _rooted(docs, threshold).groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "copies")).alias("first")
    chosen = (rows.filter("root is not null").groupBy("root").agg(first).select("first.doc_id", "first.text_hash", "first.copies")
              .union(rows.filter("root is null").select("doc_id", "text_hash", "copies")).toDF("_doc_id", "_text_hash", "_copies"))
    kept = docs.join(chosen, docs["doc_id"].eqNullSafe(of("doc_id")) & (F.xxhash64(docs["text"]) == of("text_hash")))
    single = kept.filter(of("copies") == 1).select(*(docs[c] for c in docs.columns))
    repeated = kept.filter(of("copies") > 1).select(*(docs[c] for c in docs.columns))
    return single.union(repeated.dropDuplicates(["doc_id", "text"]))


def _late_links(half_keys: DataFrame, groups: DataFrame, buckets, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between different groups that meet in a bucket.

    In each bucket with several groups, the nodes outside the largest one ask for
    partners: a node is compared with the members of a group if it shares a rare
    shingle with one of them that leaves room for a link.
    """
    size = groups.groupBy("root").agg(F.count("*").alias("members"))
    placed = (half_keys.join(groups, "node", "left").join(size, "root", "left")
              .select("node", "n_shingles", "left", "right", F.coalesce("root", "node").alias("root"),
                      F.coalesce("members", F.lit(1)).alias("members")))
    rows = buckets(placed, "root", "members")
    mixed = (rows.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                     F.max(F.struct("members", "root")).alias("largest"))
             .filter("low <> high").select("key", F.col("largest.root").alias("main")))
    open_nodes = (rows.join(mixed, "key").groupBy("node", "root")
                  .agg(F.max(F.col("root") != F.col("main")).alias("asks")).checkpoint())

    percent = round(100 * threshold)
    every = (sets.join(open_nodes.select("node"), "node", "left_semi")
             .select("node", (F.length("shingles") / 8).cast("long").alias("size"), "shingles")
             .mapInArrow(_explode, "node long, size long, shingle long"))
    common = every.groupBy("shingle").agg(F.count("*").alias("nodes")).filter("nodes > 1")
    whole = Window.partitionBy("node")
    rare = (every.join(common, "shingle")
            .withColumn("place", F.col("size") - F.count("*").over(whole)
                        + F.row_number().over(whole.orderBy("nodes", "shingle")))
            .filter(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
            .select("node", "size", "shingle", "place").join(open_nodes, "node").checkpoint())

    # What follows the first shared shingle must still suffice for a link. Members
    # of a group that are alike in this respect are looked up as one.
    asking = rare.filter("asks").select("shingle", "node", F.col("size").alias("own"), F.col("place").alias("at"), "root")
    asked = (rare.groupBy("shingle", F.col("root").alias("other"), "size").agg(F.min("place").alias("place")))
    enough = ((100 + percent) * (F.least(F.col("own") - F.col("at"), F.col("size") - F.col("place")) + 1)
              >= percent * (F.col("own") + F.col("size")))
    hopes = asking.join(asked, "shingle").filter((F.col("root") != F.col("other")) & enough).select(
        "node", "own", "other").distinct()
    members = open_nodes.select("node", F.col("root").alias("other"))
    return _links_in_blocks(hopes, members, sets, percent)


def _links_in_blocks(hopes: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare nodes with all members of the groups that they may belong to.

    ``hopes`` has (node, other), ``members`` (node, other). Both sides of a group
    are dealt into blocks of about BLOCK nodes, and each block of askers meets each
    block of members in some task. One link for an asker and block is enough to
    join the groups, so no more are returned.
    """
    hopes = hopes.select("node", "other").distinct().checkpoint()
    blocks = lambda rows, name: rows.groupBy("other").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = blocks(hopes, "ask_blocks").join(blocks(members, "blocks"), "other")
    slots = max(1, hopes.count() // BLOCK)

    def dealt(rows: DataFrame, own: str, across: str) -> DataFrame:
        return (rows.join(sizes, "other").join(sets, "node")
                .withColumn(own, F.pmod(F.xxhash64("node"), own).cast("int"))
                .withColumn(across, F.explode(F.sequence(F.lit(0), F.col(across) - 1)))
                .withColumn("block", F.xxhash64("other", "ask_blocks", "blocks"))
                .select(F.pmod("block", F.lit(slots)).alias("slot"), "block", "node", "shingles")
                .toDF("slot", "block", "node", "shingles"))  # columns of its own on either side

    def search(asking: pa.Table, asked: pa.Table) -> pa.Table:
        found, blocks = [], {}
        for block, node, own in zip(*(asked[c].to_pylist() for c in ("block", "node", "shingles")), strict=True):
            blocks.setdefault(block, []).append((node, np.frombuffer(own, np.uint64)))
        joined = {b: (np.array([n for n, _ in own]), np.concatenate([s for _, s in own]), np.array([len(s) for _, s in own]))
                  for b, own in blocks.items()}
        for block, node, own in zip(*(asking[c].to_pylist() for c in ("block", "node", "shingles")), strict=True):
            if block in joined:
                nodes, others, sizes_ = joined[block]
                own = np.frombuffer(own, np.uint64)
                hits = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
                shared = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes_) - sizes_)
                linked = nodes[(100 * shared >= percent * (len(own) + sizes_ - shared)) & (nodes != node)]
                if len(linked):
                    found.append((max(node, int(linked[0])), min(node, int(linked[0]))))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return (dealt(hopes, "ask_blocks", "blocks").groupBy("slot")
            .cogroup(dealt(members, "blocks", "ask_blocks").groupBy("slot")).applyInArrow(search, "a long, b long"))
