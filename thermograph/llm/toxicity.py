"""Toxicity scores from a sparse logistic regression over hashed word features.

Features are words, the beginnings of words (which inflected forms share),
adjacent word pairs and pairs one word apart (skip-grams), lower-cased and hashed
into a fixed number of slots; a feature counts once per text. The weights come from follow-the-regularised-leader (FTRL-proximal)
updates with a learning rate of its own for each slot; its L1 term leaves most
weights at exactly zero, so the fitted model is a short list of slots that is
cheap to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.llm.words import LOWER_CASE, NOT_ALPHANUMERIC, buffers, mix, word_hashes

_KINDS = np.array([0x51ED27, 0x7A3C9B15, 0x1B873593, 0x2545F491], np.uint64)
_STEM_BYTES = 4


@dataclass(frozen=True)
class FtrlSettings:
    """``max_rows`` bounds the labelled texts that are learnt from; the ones
    with the smallest hashes of their ids are taken. ``alpha`` and ``beta`` set the
    learning rates, ``l1`` and ``l2`` the shrinkage."""

    slots_log2: int = 22
    max_rows: int = 6000
    passes: int = 3
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0


def features(texts: pa.Array, slots_log2: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) of every word, stem, word pair and skip-gram, repeats included."""
    words, bounds = word_hashes(texts, NOT_ALPHANUMERIC, LOWER_CASE)
    stems, _ = word_hashes(texts, NOT_ALPHANUMERIC, LOWER_CASE, _STEM_BYTES)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    shift = np.uint64(64 - slots_log2)
    rows, slots = [text, text], [mix(words + _KINDS[0]) >> shift, mix(stems + _KINDS[3]) >> shift]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        pair = words[:-gap][same] * np.uint64(31) + words[gap:][same] + _KINDS[gap]
        rows.append(text[gap:][same])
        slots.append(mix(pair) >> shift)
    return np.concatenate(rows), np.concatenate(slots).astype(np.int64)


def learn(texts: pa.Array, labels: np.ndarray, settings: FtrlSettings) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on the texts in the given order; the non-zero slots, their weights
    and the intercept."""
    size = 1 << settings.slots_log2
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last slot is the intercept

    def weights(slots):
        shrunk = np.sign(z[slots]) * np.maximum(np.abs(z[slots]) - settings.l1 * (slots < size), 0)
        return -shrunk / ((settings.beta + np.sqrt(n[slots])) / settings.alpha + settings.l2)

    own = [np.append(np.unique(features(texts.slice(i, 1), settings.slots_log2)[1]), size) for i in range(len(texts))]
    for _ in range(settings.passes):
        for slots, label in zip(own, labels, strict=True):
            w = weights(slots)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            step = (np.sqrt(n[slots] + gradient ** 2) - np.sqrt(n[slots])) / settings.alpha
            z[slots] += gradient - step * w
            n[slots] += gradient ** 2
    every = weights(np.arange(size + 1))
    used = np.flatnonzero(every[:size])
    return used, every[used], float(every[size])


@dataclass(frozen=True)
class ToxicityModel:
    slots: np.ndarray
    weights: np.ndarray
    intercept: float
    slots_log2: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic; an empty text gets the intercept's."""
        table = np.zeros(1 << self.slots_log2, np.float32)
        table[self.slots] = self.weights
        _, offsets = buffers(texts)
        out, at = np.zeros(len(texts)), 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (1 << 21), side="right")) - 1)
            rows, slots = features(texts.slice(at, end - at), self.slots_log2)
            hit = table[slots] != 0
            once = np.unique((rows[hit] << self.slots_log2) | slots[hit])
            out[at:end] = np.bincount(once >> self.slots_log2, table[once & (len(table) - 1)], end - at)
            at = end
        return 1 / (1 + np.exp(-np.clip(out + self.intercept, -35, 35)))

    def scorer(self, df: DataFrame):
        """A function from a text column of ``df``'s session to its score."""
        shared = df.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(shared.value.score(texts))

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: FtrlSettings | None = None,
                 usable: Column | None = None) -> ToxicityModel:
    """Learn from texts of ``docs`` (doc_id, text) that ``labels`` (doc_id,
    toxic 0/1) covers.

    ``usable`` narrows the labels by a condition on ``doc_id``. Rows without an
    id or a label are left out; an id labelled twice counts as toxic if any of
    its labels is 1. Without any label every score is 0.5.
    """
    settings = settings or FtrlSettings()
    known = labels.select("doc_id", "toxic").dropna()
    if usable is not None:
        known = known.filter(usable)
    chosen = (known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_rows))
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(settings.max_rows).select("text", "toxic"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.record_batch(
            {"text": pa.array([], pa.string()), "toxic": pa.array([], pa.int32())})])
        slots, weights, intercept = learn(seen["text"].combine_chunks(), seen["toxic"].to_numpy(), settings)
        yield pa.record_batch({"slot": pa.array(np.append(slots, -1)), "weight": pa.array(np.append(weights, intercept))})

    fitted = rows.coalesce(1).mapInArrow(fit, "slot long, weight double").toPandas()
    kept = fitted[fitted.slot >= 0]
    return ToxicityModel(kept.slot.to_numpy(), kept.weight.to_numpy(),
                         float(fitted.weight[fitted.slot < 0].sum()), settings.slots_log2)
