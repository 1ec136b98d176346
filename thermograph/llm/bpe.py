"""Byte-pair encoding and decoding with a given vocabulary file.

A text is normalised and cut into pre-tokens; within each pre-token, pairs of
neighbouring symbols merge in the vocabulary's order. A segment tree over the ranks of the
adjacent pairs finds each merge: its root is the leftmost pair of the lowest
rank, and a merge updates at most three leaves. Merging a pre-token of n characters
thus takes n log n steps, however long it is. The trees of many pre-tokens are rows of
one array and take their steps together.

Handles vocabularies in the ``tokenizers`` JSON format with word-end suffixes: NFC,
lower case, white space dropped.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.words import pieces

CACHED_WORDS = 300_000
CELLS = 1 << 19  # symbols merged side by side
_NONE = 1 << 62


def byte_symbols() -> list[str]:
    """A printable character for each byte: itself where it is printable Latin-1,
    else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = chain(range(256, 512))
    return [chr(b) if b in shown else chr(next(free)) for b in range(256)]


class Merges:
    """The merges of a vocabulary, applied to many symbol sequences side by side."""

    def __init__(self, triples: list[tuple[int, int, int]]):
        """``triples``: (left, right, merged) in the order of their ranks."""
        left, right, self._merged = np.array(triples, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[self._ranks], _NONE)

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of a pair in one number, or _NONE."""
        keys = left << 32 | right
        at = np.searchsorted(self._keys[:-1], keys)
        ranks = np.append(self._ranks, 0)[at]
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), ranks << 32 | place, _NONE)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge within each row until no pair is left. Rows end in -1s; merged-away
        symbols become -1 too."""
        rows, width = symbols.shape
        leaves = 1 << max(width - 1, 0).bit_length()
        symbols = np.pad(symbols, ((0, 0), (0, 1)), constant_values=-1)
        after = np.tile(np.arange(1, width + 2), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))
        tree = np.full((rows, 2 * leaves), _NONE)
        tree[:, leaves:leaves + width] = self._leaf(symbols[:, :-1], symbols[:, 1:], np.arange(width))
        level = leaves
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        while len(row := np.flatnonzero(tree[:, 1] != _NONE)):
            best = tree[row, 1]
            here = best & 0xFFFFFFFF
            gone = after[row, here]
            then = after[row, gone]
            symbols[row, here], symbols[row, gone] = self._merged[best >> 32], -1
            after[row, here], before[row, then] = then, here
            previous = before[row, here]
            left = np.maximum(previous, 0)
            tree[row, leaves + gone] = _NONE
            tree[row, leaves + here] = self._leaf(symbols[row, here], symbols[row, then], here)
            fresh = self._leaf(symbols[row, left], symbols[row, here], left)
            tree[row, leaves + left] = np.where(previous >= 0, fresh, tree[row, leaves + left])
            every, node = np.tile(row, 3), leaves + np.concatenate([gone, here, left])
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                tree[every, node] = np.minimum(tree[every, 2 * node], tree[every, 2 * node + 1])
        return symbols[:, :-1]


class BpeTokenizer:
    """Encoder and decoder for one vocabulary; ``spec`` is the JSON file's text."""

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        model, vocab = tokenizer["model"], tokenizer["model"]["vocab"]
        self._inner = np.array([vocab[c] for c in byte_symbols()])
        self._last = np.array([vocab[c + model["end_of_word_suffix"]] for c in byte_symbols()])
        self._merges = Merges([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]])
        self._special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self._tokens = {i: t for t, i in chain(vocab.items(), self._special.items())}
        pattern = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pre_token = regex.compile(pattern)
        self._ascii = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._packed: dict[str, bytes] = {}

    def pre_tokens(self, text: str) -> list[str]:
        """The units that are encoded on their own; special tokens stay whole."""
        if any(s in text for s in self._special):
            return [p for part in self._cut.split(text) for p in ([part] if part in self._special else self._words(part))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return self._ascii.findall(text.lower())
        # Lower case goes by character: a sigma at a word's end is like any other.
        return self._pre_token.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def pieces(self, pre_tokens: list[str]) -> list[bytes]:
        """Token ids of each pre-token, as packed unsigned 32-bit integers."""
        data = [p.encode() for p in pre_tokens]
        length = np.array([len(d) for d in data], np.int64)
        order, out = np.argsort(length, kind="stable"), [b""] * len(data)
        at = 0
        while at < len(order):
            # Sequences of up to the same power of two go together.
            width = 1 << int(length[order[at]] - 1).bit_length()
            end = min(at + max(1, CELLS // width), int(np.searchsorted(length[order], width, side="right")))
            chosen = order[at:end]
            raw = np.frombuffer(b"".join([data[i] for i in chosen]), np.uint8)
            symbols = np.full((len(chosen), width), -1)
            symbols[np.arange(width) < length[chosen, None]] = self._inner[raw]
            symbols[np.arange(len(chosen)), length[chosen] - 1] = self._last[raw[np.cumsum(length[chosen]) - 1]]
            merged = self._merges.apply(symbols)
            kept = merged >= 0
            packed, ends = merged[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1)) * 4
            for i, a, b in zip(chosen.tolist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                out[i] = packed[a:b]
            at = end
        for i, p in enumerate(pre_tokens):
            if p in self._special:
                out[i] = np.array([self._special[p]], "<u4").tobytes()
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as packed unsigned 32-bit integers; null is empty."""
        words, packed = [self.pre_tokens(t or "") for t in texts], self._packed
        if len(packed) > CACHED_WORDS:
            packed.clear()
        fresh = list(set(chain.from_iterable(words)).difference(packed))
        packed.update(zip(fresh, self.pieces(fresh), strict=True))
        return [b"".join([packed[w] for w in own]) for own in words]

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids: tokens joined by a space each, special
        ones and word ends included."""
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoder(df: DataFrame, spec: str):
    """A function from a text column to its packed token ids (binary)."""
    shared = df.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer, out = tokenizer_of(shared.value), []
        for part in pieces(pa.record_batch({"text": texts}), "text"):
            out += tokenizer.encode(part.column("text").to_pylist())
        return pa.array(out, pa.binary())

    return encode


def decoder(df: DataFrame, spec: str):
    """A function from a column of packed token ids to their text."""
    shared = df.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokenizer = tokenizer_of(shared.value)
        return pa.array([tokenizer.decode(x.as_py() or b"") for x in ids], pa.string())

    return decode


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_spec(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Text of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(vocabulary_path(name, folder), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def tokenizer_of(spec: str) -> BpeTokenizer:
    """One tokenizer for each vocabulary and Python process, with its cache."""
    return BpeTokenizer(spec)
