"""Find passages that occur in more than one document, with a sparse suffix array.

Only some suffixes are kept: those at minimisers, the positions whose next ``ANCHOR`` words
hash lowest within some window of ``MIN_WORDS``. The choice depends on the window's words
alone, so two copies of a passage keep the same positions. Sorted by their first words,
copies become neighbours; a suffix that starts like none of its neighbours is alone.

The others are extended to the left and right: a suffix carries a 64-bit hash of every
window that chose it, from the one that reaches furthest left to the one that reaches
furthest right, and each is matched with those of all suffixes that start alike. A line that
thousands of documents have therefore hides no longer passage, and makes none. Windows
that overlap add up to whole passages.

The sort is spread over tasks by ranges, which may cut a large group of suffixes anywhere;
the windows of such a group are matched across its parts in a second step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.words import pieces, window_hashes, word_hashes

MIN_WORDS = 50
ANCHOR = 8  # words that decide about a position
PLACES = MIN_WORDS - ANCHOR + 1  # positions that a window chooses from
NO_ID = 1 << 62  # ids from here on stand for documents without one
BLOCK_SUFFIXES = 60_000  # sorted suffixes that a task compares at once
_SUFFIX = "anchor long, doc long, first int, windows binary"
_MATCH = "doc long, start long, stop long, other long, window long"


def minimisers(anchors: np.ndarray) -> np.ndarray:
    """For each run of ``PLACES`` anchors, the position of the lowest, the first if tied."""
    if len(anchors) < PLACES:
        return np.zeros(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(anchors, PLACES).argmin(axis=1) + np.arange(len(anchors) - PLACES + 1)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in pieces(b, "text")):
        words, bounds = word_hashes(part.column("text"))
        count = np.maximum(np.diff(bounds) - MIN_WORDS + 1, 0)
        text = np.repeat(np.arange(len(count)), count)
        if not len(text):
            continue
        start = bounds[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        anchors = window_hashes(words, ANCHOR)
        chosen = minimisers(anchors)[start]
        opens = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])]))
        ends = (np.append(opens, len(start)) * 8).astype(np.int32)
        windows = np.ascontiguousarray(window_hashes(words, MIN_WORDS)[start])
        yield pa.record_batch({
            "anchor": pa.array(anchors[chosen[opens]].view(np.int64)), "doc": pa.array(part.column("doc").to_numpy()[text[opens]]),
            "first": pa.array((start - bounds[text])[opens].astype(np.int32)),
            "windows": pa.Array.from_buffers(pa.binary(), len(opens), [None, pa.py_buffer(ends), pa.py_buffer(windows)])})


def _windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The window hashes of all suffixes, and how many each has."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].copy().view(np.int64), np.diff(ends) // 8


def shared_windows(part: pa.Table, cut: list[int]) -> Iterator[pa.RecordBatch]:
    """Matches of ``MIN_WORDS`` or more between sorted suffixes.

    Suffixes that start with an anchor in ``cut`` have others like them elsewhere. Their
    windows are returned too: those without a match with their place, and of the others
    the two smallest documents.
    """
    anchor = part["anchor"].to_numpy()
    alike, loose = np.concatenate([[False], anchor[1:] == anchor[:-1], [False]]), np.isin(anchor, cut)
    some = np.flatnonzero(alike[1:] | alike[:-1] | loose)
    if not len(some):
        return
    part, loose = part.take(pa.array(some)).combine_chunks(), loose[some]
    window, count = _windows(part["windows"].chunk(0))
    suffix = np.repeat(np.arange(len(some)), count)
    start = part["first"].to_numpy().astype(np.int64)[suffix] + np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count)

    order = np.argsort(window)
    window, suffix, start = window[order], suffix[order], start[order]
    doc, none = part["doc"].to_numpy()[suffix], np.iinfo(np.int64).max
    opens = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]]))
    group = np.repeat(np.arange(len(opens)), np.diff(opens, append=len(window)))
    low = np.minimum.reduceat(doc, opens)
    second = np.minimum.reduceat(np.where(doc == low[group], none, doc), opens)
    other = np.where(doc == low[group], second[group], low[group])
    hit = other != none

    # All windows of a suffix hold its first words, so those that match join up.
    least, most, partner = np.full(len(some), none), np.full(len(some), -1), np.full(len(some), none)
    np.minimum.at(least, suffix[hit], start[hit])
    np.maximum.at(most, suffix[hit], start[hit])
    np.minimum.at(partner, suffix[hit], other[hit])
    found = most >= 0
    yield _rows(part["doc"].to_numpy()[found], least[found], stop=most[found] + MIN_WORDS, other=partner[found])

    asks, known = np.flatnonzero(loose[suffix] & ~hit), np.flatnonzero(loose[suffix[opens]] & (second != none))
    yield _rows(np.concatenate([doc[asks], low[known], second[known]]),
                pa.array(np.append(start[asks], np.zeros(2 * len(known), np.int64)),
                         mask=np.arange(len(asks) + 2 * len(known)) >= len(asks)),
                window=np.concatenate([window[asks], *2 * [window[opens[known]]]]))


def _rows(doc: np.ndarray, start: np.ndarray | pa.Array, **more: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"doc": pa.array(doc), "start": pa.array(start), **{
        name: pa.array(more[name]) if name in more else pa.nulls(len(doc), pa.int64()) for name in ("stop", "other", "window")}})


def _compare(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Matches within a sorted part, read in blocks that end between anchors if they can."""
    held, cut = [], []
    for batch in (b for b in batches if b.num_rows):
        held.append(batch)
        cut = cut or [batch["anchor"][0].as_py()]
        if sum(b.num_rows for b in held) >= block:
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            end = int(np.searchsorted(anchors, anchors[-1]))
            if not end:
                cut.append(int(anchors[-1]))
                end = len(table)
            yield from shared_windows(table.slice(0, end), cut)
            held = table.slice(end).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield from shared_windows(table, [*cut, table["anchor"][-1].as_py()])


def repeated_passages(docs: DataFrame, block_suffixes: int = BLOCK_SUFFIXES) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) of 50 words or more that another document has too.

    Returns a row per passage: doc_id, first_word (from 0), n_words and shared_with
    (the smallest id found with a part of it). Documents without such a passage have no
    row. Rows that share an id count as one document; rows without an id are told
    apart by their texts and come back with a null id.
    """
    doc = F.coalesce("doc_id", F.lit(NO_ID) + F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 3))
    compared = (docs.select(doc.alias("doc"), "text").mapInArrow(_suffixes, _SUFFIX)
                .repartitionByRange("anchor", "doc").sortWithinPartitions("anchor", "doc", "first")
                .mapInArrow(lambda batches: _compare(batches, block_suffixes), _MATCH)
                .checkpoint())
    # Each part of a group that was cut has at most two documents for a window.
    having = F.collect_set("doc").over(Window.partitionBy("window"))
    late = (compared.filter("window is not null").withColumn("other", F.array_min(F.array_remove(having, F.col("doc"))))
            .filter("start is not null and other is not null")
            .select("doc", "start", (F.col("start") + MIN_WORDS).alias("stop"), "other"))
    matches = compared.filter("window is null").select("doc", "start", "stop", "other").union(late)
    order = Window.partitionBy("doc").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    shown = lambda c: F.when(F.col(c) < NO_ID, F.col(c))
    return (matches.withColumn("opens", F.coalesce((F.col("start") > reach).cast("int"), F.lit(0)))
            .withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "passage").agg(F.min("start").alias("first_word"), F.max("stop").alias("stop"), F.min("other").alias("other"))
            .select(shown("doc").alias("doc_id"), "first_word", (F.col("stop") - F.col("first_word")).alias("n_words"),
                    shown("other").alias("shared_with")))
