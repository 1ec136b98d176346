"""Split and hash the words of many texts at once, straight from Arrow buffers.

Texts are handled as UTF-8 bytes. A word is a run of bytes that are not
separators, so multi-byte characters never split. Work goes on in spans of
about a megabyte that end between words, which bounds memory for texts of any
length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
SPAN = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_table(members: bytes) -> np.ndarray:
    """A look-up table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


WHITE_SPACE = byte_table(b" \t\n\x0b\x0c\r")
NOT_ALPHANUMERIC = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE.copy()
LOWER_CASE[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets between them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _spans(data: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes after a separator, about every SPAN bytes."""
    at = 0
    while at < len(data):
        end = at + SPAN
        while end < len(data):
            gaps = np.flatnonzero(separators[data[end:end + SPAN]])
            if len(gaps):
                end += int(gaps[0]) + 1
                break
            end += SPAN
        end = min(end, len(data))
        yield at, end
        at = end


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE,
                case: np.ndarray = SAME_CASE, first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and for text i its range in them:
    ``bounds[i]`` to ``bounds[i + 1]``. With ``first``, only that many bytes of
    each word count."""
    data, offsets = buffers(texts)
    first_bytes = np.unique(offsets[:-1])
    hashes, starts = [], []
    for at, end in _spans(data, separators):
        part = case[data[at:end]]
        kept = ~separators[part]
        opens = kept.copy()
        opens[1:] &= ~kept[:-1]
        cuts = first_bytes[np.searchsorted(first_bytes, at):np.searchsorted(first_bytes, end)] - at
        opens[cuts] = kept[cuts]
        begin = np.flatnonzero(opens)
        if not len(begin):
            continue
        kept = np.flatnonzero(kept)
        order = np.searchsorted(kept, begin)
        length = np.diff(order, append=len(kept))
        place = np.arange(len(kept)) - np.repeat(order, length)
        powers = np.cumprod(np.full(int(length.max()), _BASE))
        values = (part[kept].astype(np.uint64) + np.uint64(1)) * powers[place]
        if first:
            values[place >= first] = 0
        hashes.append(mix(np.add.reduceat(values, order)))
        starts.append(begin + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word; runs
    that cross from one text into the next are the caller's to leave out."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    factor = np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(size):
            factor = factor * _BASE
            out += words[k:k + n] * factor
    return mix(out)


def pieces(batch: pa.RecordBatch, column: str, limit: int = 2 * SPAN) -> Iterator[pa.RecordBatch]:
    """Slice a batch so that each slice's texts hold about ``limit`` bytes at
    most, or are one longer text."""
    _, offsets = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
