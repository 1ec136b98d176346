"""Remove passages that an earlier document already has.

Every position of a document starts a suffix. Suffixes that share their first words
meet in one group, where those with the same first ``size`` words are repeats. All but the
ones of the first document (by id) mark words to remove; marks that overlap add up to
longer repeats.

Groups are prefixes of varying length: rare first words are taken together, and frequent ones
are split by the first five words, then by all ``size``, until a group holds about
``group_suffixes`` suffixes and fits a task's memory. Of a passage that many documents share,
a task passes on only its first document's copy.

Suffixes are compared by a 64-bit hash of all their ``size`` words. Shorter prefixes
only settle the group.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.words import WORD, pieces, window_hashes, word_hashes

BRANCHES = (2, 5)  # words of the prefixes that groups are made of
SLOTS = 1 << 16
GROUP_SUFFIXES = 3_000_000
NO_ID = 1 << 62  # ids from here on stand for documents without one
_PLACES = "chunk long, docs binary, tags binary, runs binary, gaps binary"


def suffix_keys(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Of every suffix of ``size`` words or more: the hash of those words, the slots of
    its two shorter prefixes, its text's number and its first word."""
    words, bounds = word_hashes(texts)
    count = np.maximum(np.diff(bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    first = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = bounds[:-1][text] + first
    short, middle, full = (window_hashes(words, n)[at] if len(at) else np.zeros(0, np.uint64) for n in (*BRANCHES, size))
    return full, _slot(short), _slot(middle), text, first


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def pack_gaps(values: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps between rising numbers as bytes, and the number of bytes of each.

    Each run that ``opens`` begins counts from 0. A byte of 255 adds to the next.
    """
    gaps = np.diff(values, prepend=0)
    gaps[opens] = values[opens]
    length = gaps // 255 + 1
    out = np.full(int(length.sum()), 255, np.uint8)
    out[np.cumsum(length) - 1] = gaps % 255
    return out, length


def unpack_gaps(data: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The numbers that ``pack_gaps`` packed; ``runs`` has the size of each run."""
    total = np.cumsum(data, dtype=np.int64)[data != 255]
    ends = np.cumsum(runs)
    return total - np.repeat(np.concatenate([[0], total[ends[:-1] - 1]]) if len(runs) else ends, runs)


def _later(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same key."""
    order = np.lexsort((docs, keys))
    key, doc = keys[order], docs[order]
    opens = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
    out = np.zeros(len(keys), bool)
    out[order] = doc > doc[opens][np.cumsum(opens) - 1]
    return out


def prefix_groups(counts: np.ndarray, group_suffixes: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of each slot of leading bits: small slots
    share a group with their neighbours, large ones are split."""
    parts = np.maximum(-(-counts // group_suffixes), 1)
    first, at, filled = np.zeros(len(counts), np.int64), 0, 0
    for slot in range(len(counts)):
        if filled and filled + counts[slot] > group_suffixes:
            at, filled = at + 1, 0
        first[slot] = at
        if parts[slot] > 1:
            at += int(parts[slot])
        else:
            filled += int(counts[slot])
    return first, parts


def place_in_groups(keys: np.ndarray, short: np.ndarray, middle: np.ndarray, plan: tuple[np.ndarray, ...]) -> np.ndarray:
    """The group of each suffix. ``plan`` has what ``prefix_groups`` returns for the
    slots of the shortest prefix, and the number of parts for those of the next."""
    starts, parts, more = plan
    group = starts[short] + middle * parts[short] // SLOTS
    return group * SLOTS + np.where(parts[short] > 1, _slot(keys) * more[middle] // SLOTS, 0)


def remove_repeats(docs: DataFrame, size: int = 13, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Drop the words of ``docs`` (doc_id, text) that lie in a run of ``size`` words
    which also starts in a document with a smaller id.

    Returns a row per input row: doc_id, n_words, n_removed and text (the words
    that stay, joined by single spaces). All runs are judged on the input. Null texts have
    no words. Rows without an id come after all others, by their texts; rows that share
    an id don't count as earlier than each other.
    """
    content = F.xxhash64(F.coalesce("text", F.lit("")))
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID) + F.shiftrightunsigned(content, 3)).alias("doc"),
                        content.alias("content"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * SLOTS, np.int64)
        for part in (p for b in batches for p in pieces(b, "text")):
            _, short, middle, _, _ = suffix_keys(part.column("text"), size)
            seen += np.concatenate([np.bincount(x, minlength=SLOTS) for x in (short, middle)])
        yield pa.record_batch({"slot": pa.array(np.flatnonzero(seen)), "n": pa.array(seen[seen > 0])})

    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * SLOTS, np.int64)
    counts[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    plan = docs.sparkSession.sparkContext.broadcast((
        *prefix_groups(counts[:SLOTS], group_suffixes), np.maximum(-(-counts[SLOTS:] // group_suffixes), 1)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p.slice(i, SLOTS) for b in batches for p in pieces(b, "text") for i in range(0, len(p), SLOTS)):
            keys, short, middle, text, first = suffix_keys(part.column("text"), size)
            docs, contents = (part.column(c).to_numpy().tobytes() for c in ("doc", "content"))
            doc, tag = part.column("doc").to_numpy()[text], text
            later = _later(keys, doc)
            group = place_in_groups(keys, short, middle, plan.value)
            # What is settled here goes on as it is, in groups below zero, and so do the texts' ids.
            chunk = int.from_bytes(hashlib.blake2b(docs + contents, digest_size=7).digest())
            group[later] = settled = -1 - chunk % 256
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order], prepend=group.min() - 1)) if len(order) else np.zeros(0, np.int64)
            rows = [(int(group[i[0]]), keys[i].tobytes(), chunk, *_places(doc[i], tag[i], first[i]))
                    for i in np.split(order, cuts[1:]) if len(i)]
            rows.append((settled, b"", chunk, docs, contents, b"", b""))
            yield _batch(rows, {"group": pa.int64(), "keys": pa.binary(), "chunk": pa.int64(), **_BLOBS})

    def search(table: pa.Table) -> pa.Table:
        moved = table.select(["chunk", *_BLOBS])
        if table["group"][0].as_py() < 0:
            return moved
        keys = np.concatenate([np.frombuffer(k.as_py(), np.uint64) for k in table["keys"]])
        places = [_unpack(row) for row in moved.to_pylist()]
        doc, tag, first = (np.concatenate(x) for x in zip(*places, strict=True))
        ends = np.cumsum([len(x[0]) for x in places])
        rows, later = [], _later(keys, doc)
        for chunk, own in zip(moved["chunk"].to_pylist(), np.split(np.arange(len(doc)), ends[:-1]), strict=True):
            own = own[later[own]]
            if len(own):
                rows.append((chunk, *_places(doc[own], tag[own], first[own])))
        return pa.Table.from_batches([_batch(rows, {"chunk": pa.int64(), **_BLOBS})])

    def collect(table: pa.Table) -> pa.Table:
        """All marks of the texts that were read together, a row for each text."""
        rows, columns = table.to_pylist(), {"doc": pa.int64(), "content": pa.int64(), "marks": pa.binary()}
        texts = next(r for r in rows if not r["runs"])
        marked = [_unpack(r) for r in rows if r["runs"]]
        if not marked:
            return pa.Table.from_batches([_batch([], columns)])
        _, text, first = (np.concatenate(x) for x in zip(*marked, strict=True))
        order = np.lexsort((first, text))
        text, first = text[order], first[order]
        opens = np.flatnonzero(np.diff(text, prepend=-1))
        doc, content = (np.frombuffer(texts[c], np.int64)[text[opens]].tolist() for c in ("docs", "tags"))
        return pa.Table.from_batches([_batch(list(zip(doc, content, (
            pack_gaps(own, np.zeros(1, np.int64))[0].tobytes() for own in np.split(first, opens[1:])), strict=True)), columns)])

    marks = (keyed.mapInArrow(split, "group long, keys binary, " + _PLACES)
             .groupBy("group").applyInArrow(search, _PLACES)
             .groupBy("chunk").applyInArrow(collect, "doc long, content long, marks binary")
             .groupBy("doc", "content").agg(F.max("marks").alias("marks")))  # repeated rows have the same marks

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(WORD)
        for part in (p for b in batches for p in pieces(b, "text")):
            out = []
            for text, marked in zip(part.column("text").to_pylist(), part.column("marks").to_pylist(), strict=True):
                words, n = word.findall(text or ""), 0
                if marked:
                    edges = np.zeros(len(words) + 1, np.int64)
                    data = np.frombuffer(marked, np.uint8)
                    at = np.unique(unpack_gaps(data, np.array([np.count_nonzero(data != 255)])))
                    edges[at] += 1
                    edges[at + size] -= 1
                    gone = np.cumsum(edges[:-1]) > 0
                    n = int(gone.sum())
                    out.append((len(words), n, " ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])))
                else:
                    out.append((len(words), 0, " ".join(words)))
            yield pa.record_batch([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(
                zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True))], ["doc_id", "n_words", "n_removed", "text"])

    return (keyed.join(marks, ["doc", "content"], "left").select("doc_id", "text", "marks")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string"))


_BLOBS = {name: pa.binary() for name in ("docs", "tags", "runs", "gaps")}


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def _opens(doc: np.ndarray, tag: np.ndarray) -> np.ndarray:
    """Where another text begins."""
    return np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])]))


def _places(doc: np.ndarray, tag: np.ndarray, first: np.ndarray) -> tuple[bytes, ...]:
    """Places of suffixes in the order of the texts: a text's id and its number in the chunk
    once, and its suffixes' first words as steps."""
    opens = _opens(doc, tag)
    return (doc[opens].tobytes(), tag[opens].astype("<u2").tobytes(),
            np.diff(opens, append=len(doc)).astype("<u4").tobytes(), pack_gaps(first, opens)[0].tobytes())


def _unpack(row: dict[str, bytes]) -> tuple[np.ndarray, ...]:
    runs = np.frombuffer(row["runs"], "<u4").astype(np.int64)
    doc, tag = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["tags"], "<u2").astype(np.int64)
    return np.repeat(doc, runs), np.repeat(tag, runs), unpack_gaps(np.frombuffer(row["gaps"], np.uint8), runs)
