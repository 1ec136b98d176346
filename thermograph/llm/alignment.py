"""Align the tokens that two tokenizers cut the same texts into.

Both token sequences are laid over the bytes of a text. A sparse matrix says which tokens
hold which bytes; the product of one tokenizer's matrix with the other's transpose links
tokens that overlap, with the number of bytes they share. Places where tokens of both end
cut a text into groups; the product of the two token-group matrices links tokens of one
group. Matrices are in compressed-row form, and products go row by row after Gustavson: the
rows of the right factor that a row of the left one names are merged.

Texts are handled in chunks of about two megabytes. A chunk keeps a list of its distinct pairs
of linked ids, by which the pairs' document counts over the whole corpus come back to it.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermograph.llm.bpe import byte_symbols
from thermograph.llm.words import pieces
from thermograph.session import new_work_dir

PRODUCT_CELLS = 1 << 22  # entries merged at once


@dataclass(frozen=True)
class Incidence:
    """A sparse 0/1 matrix: row i has ones in columns[starts[i]:starts[i + 1]], rising."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, lengths: np.ndarray) -> Incidence:
        """Rows that hold the next ``lengths[i]`` columns each."""
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return cls(ends, np.arange(ends[-1]), int(ends[-1]))

    @cached_property
    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        counts = np.bincount(self.columns, minlength=self.width)
        order = np.argsort(self.columns, kind="stable")
        return Incidence(np.concatenate([[0], np.cumsum(counts)]), rows[order], len(self.starts) - 1)

    def row_work(self, other: Incidence) -> np.ndarray:
        """How many entries of ``other`` each row of the product merges."""
        sizes = np.concatenate([[0], np.cumsum(np.diff(other.starts)[self.columns])])
        return sizes[self.starts[1:]] - sizes[self.starts[:-1]]

    def times(self, other: Incidence) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The product's entries, some rows at a time: row, column and value."""
        work = np.cumsum(self.row_work(other))
        row, rows = 0, len(self.starts) - 1
        while row < rows:
            done = work[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(work, done + PRODUCT_CELLS, side="right")))
            inner = self.columns[self.starts[row]:self.starts[end]]
            own = np.repeat(np.arange(row, end), np.diff(self.starts[row:end + 1]))
            sizes = np.diff(other.starts)[inner]
            at = np.arange(sizes.sum()) + np.repeat(other.starts[inner] - np.cumsum(sizes) + sizes, sizes)
            cells = np.repeat(own, sizes) * other.width + other.columns[at]
            if (cells[1:] < cells[:-1]).any():
                cells.sort()
            opens = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])[:len(cells)])
            yield *np.divmod(cells[opens], max(other.width, 1)), np.diff(opens, append=len(cells))
            row = end


@dataclass(frozen=True)
class Alignment:
    """Two token sequences over the same bytes, as their tokens' lengths."""

    a_lengths: np.ndarray
    b_lengths: np.ndarray

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Overlapping tokens: place in A, place in B and the bytes they share."""
        return Incidence.of_spans(self.a_lengths).times(Incidence.of_spans(self.b_lengths).transposed)

    @cached_property
    def groups(self) -> tuple[Incidence, Incidence]:
        """Which tokens of A, and of B, are in which group."""
        a, b = np.cumsum(self.a_lengths), np.cumsum(self.b_lengths)
        cuts = a[np.append(b, 0)[np.searchsorted(b, a)] == a]
        return tuple(Incidence(np.arange(len(ends) + 1), np.searchsorted(cuts, ends), len(cuts)) for ends in (a, b))

    def group_links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tokens that share a group: place in A, place in B and 1."""
        a, b = self.groups
        return a.times(b.transposed)

    def n_group_links(self) -> np.ndarray:
        """For each token of A, how many of B share its group."""
        a, b = self.groups
        return a.row_work(b.transposed)


# How byte-level vocabularies cut a text before they merge.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_GAP = 50_000  # white space of this length takes another encoder
_GAP = re.compile(rf"(?<!\s)\s{{{LONG_GAP}}}")


class TokenizerPair:
    """Two tokenizers, from the text of a byte-level BPE file in the ``tokenizers``
    format whose ids rise with the merges (A), and the content of a ``sentencepiece``
    model (B)."""

    def __init__(self, a_spec: str, b_model: bytes):
        spec = json.loads(a_spec)
        vocab = spec["model"]["vocab"]
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary don't rise with its merges")
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        value = {c: b for b, c in enumerate(byte_symbols())}
        self.a_bytes = [b""] * (1 + max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in spec["model"]["vocab"].items():
            self.a_bytes[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
        added = {t["id"] for t in spec["added_tokens"]}
        ranks = {token: i for i, token in enumerate(self.a_bytes) if i not in added}
        self._spec = a_spec
        self._a = tiktoken.Encoding("a", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        b_ids = range(self._b.get_piece_size())
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self._b.id_to_piece(i)) for i in b_ids)]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))
        names = list(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))))
        # An id with the sign after it: end of text, next token, other tokenizer, next group.
        self._shown = [n + sign for sign in ("", ",", "|", ";") for n in names]
        self._names = len(names)

    @cached_property
    def _patient(self) -> Tokenizer:
        """A slower encoder for A, which copes with white space of any length."""
        tokenizer = Tokenizer.from_str(self._spec)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_a(self, text: str) -> list[int]:
        if len(text) > LONG_GAP and _GAP.search(text):
            return self._patient.encode(text, add_special_tokens=False).ids
        return self._a.encode_ordinary(text)

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of A and B for each text behind a space. Texts that are null or empty, or
        that the tokens of A or B don't spell out exactly, have none."""
        texts = [t or "" for t in texts]
        a_ids = [self._encode_a(" " + t) for t in texts]
        b_ids = self._b.encode(texts, num_threads=1)
        for text, a, b in zip(texts, a_ids, b_ids, strict=True):
            whole = b" " + text.encode()
            spelt = text and whole == b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b))
            yield (np.array(a), np.array(b)) if spelt else (np.zeros(0, np.int64),) * 2

    def group_text(self, a: np.ndarray, b: np.ndarray, groups: tuple[Incidence, Incidence]) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of A and B in each group."""
        place = np.concatenate([2 * groups[0].columns, 2 * groups[1].columns + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([a, b])[order]
        step = np.append(place[1:] - place[:-1], -1)
        sign = np.select([step < 0, step == 0, place % 2 == 0], [0, 1, 2], 3)
        return "".join(map(self._shown.__getitem__, (ids + sign * self._names).tolist()))


@lru_cache(maxsize=1)
def pair_of(a_spec: str, b_model: bytes) -> TokenizerPair:
    """One pair of tokenizers for each Python process."""
    return TokenizerPair(a_spec, b_model)


_COUNTS = ("n_a", "n_b", "n_groups", "n_group_links", "n_links")
_TEXT = f"doc_id long, {', '.join(f'{c} long' for c in _COUNTS)}, groups string"
_CHUNK = (f"chunk long, pairs array<struct<pair:long,docs:int>>, texts array<struct<{_TEXT.replace(' ', ':').replace(',:', ',')}>>, "
          "distinct binary, places binary, times binary")
_ALIGNED = f"{_TEXT}, n_best long, count_sum long"


def _chunk(part: pa.RecordBatch, pair: TokenizerPair, shown) -> pa.RecordBatch:
    """What a chunk's texts hold: a row for each, the distinct pairs of linked ids and how many
    texts have each, and each text's own pairs with how often they are linked in it."""
    rows, found = [], [(np.zeros(0, np.int64),) * 2]
    for doc_id, (a, b) in zip(part.column("doc_id").to_pylist(), pair.encode(part.column("text").to_pylist()), strict=True):
        if not len(a):
            rows.append((doc_id, *[0] * len(_COUNTS), ""))
            found.append(found[0])
            continue
        aligned = Alignment(pair.a_lengths[a], pair.b_lengths[b])
        linked = np.concatenate([a[i] << 32 | b[j] for i, j, _ in aligned.links()])
        found.append(np.unique(linked, return_counts=True))
        rows.append((doc_id, len(a), len(b), aligned.groups[0].width, int(aligned.n_group_links().sum()), len(linked),
                     shown(pair.group_text(a, b, aligned.groups))))
    pairs, places, docs = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True, return_counts=True)
    names = ("doc_id", *_COUNTS, "groups")
    texts = pa.StructArray.from_arrays([pa.array(c, pa.string() if n == "groups" else pa.int64())
                                        for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    packed = lambda values: pa.array([np.asarray(values).astype(np.int32).tobytes()])
    return pa.record_batch({
        "chunk": pa.array([uuid.uuid4().int >> 65], pa.int64()),
        "pairs": one(pa.StructArray.from_arrays([pa.array(pairs), pa.array(docs.astype(np.int32))], ["pair", "docs"])),
        "texts": one(texts), "distinct": packed([len(p) for p, _ in found[1:]]), "places": packed(places),
        "times": packed(np.concatenate([n for _, n in found]))})


def _add_counts(chunk: pa.Table, pairs: pa.Table) -> pa.Table:
    """A row for each text of a chunk, with the sums over its links of what ``pairs`` says."""
    order = np.argsort(pairs["pair"].to_numpy())
    distinct, places, times = (np.frombuffer(chunk[c][0].as_py(), np.int32).astype(np.int64) for c in ("distinct", "places", "times"))
    ends = np.concatenate([[0], np.cumsum(distinct)])
    texts = chunk["texts"].chunk(0).flatten()
    columns = dict(zip([f.name for f in texts.type], texts.flatten(), strict=True))
    for name, of_pair in (("n_best", "best"), ("count_sum", "docs")):
        sums = np.concatenate([[0], np.cumsum(times * pairs[of_pair].to_numpy()[order].astype(np.int64)[places])])
        columns[name] = pa.array(sums[ends[1:]] - sums[ends[:-1]])
    return pa.table(columns)


def align_tokenizers(docs: DataFrame, a_spec: str, b_model: bytes, digest: bool = False) -> DataFrame:
    """How the tokens of A and B relate in each text of ``docs`` (doc_id, text).

    A encodes a space and the text, B the text, before which it puts a space itself. Returns a
    row per input row: doc_id, n_a and n_b (tokens), n_groups, n_group_links (pairs of an A and
    a B token in one group), n_links (pairs that overlap), groups (``a1,a2|b1;a3|b2``: the ids
    in each group, or with ``digest`` the SHA-256 of that), n_best and count_sum. These two go
    by how many documents of the corpus link a pair of ids: n_best is the number of links for
    which no other partner of the A id has more, count_sum the sum over all links.

    Null and empty texts have no tokens; neither have texts that the tokens of A or B don't
    spell out exactly. Repeated rows and ids count as documents of their own.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((a_spec, b_model))
    shown = (lambda text: hashlib.sha256(text.encode()).hexdigest()) if digest else str

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                yield _chunk(part, pair_of(*shared.value), shown)

    path = new_work_dir(spark, "alignment")
    docs.select("doc_id", "text").mapInArrow(link, _CHUNK).write.parquet(path)
    chunks = spark.read.schema(_CHUNK).parquet(path)
    found = chunks.select(F.col("chunk").alias("of"), F.inline("pairs"))
    counts = found.groupBy("pair").agg(F.sum("docs").alias("docs"))
    a_id = F.shiftright("pair", 32)
    highest = counts.groupBy(a_id.alias("a")).agg(F.max("docs").alias("most"))  # a row for each id of A at most
    known = (counts.join(F.broadcast(highest), a_id == F.col("a"))
             .select("pair", "docs", (F.col("docs") == F.col("most")).cast("int").alias("best")))
    return (chunks.drop("pairs").groupBy("chunk")
            .cogroup(found.select("of", "pair").join(known, "pair").groupBy("of"))
            .applyInArrow(_add_counts, _ALIGNED))
