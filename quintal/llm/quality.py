"""A quality classifier: a generalised additive model with pairwise interactions.

Texts are described by a few numbers, each cut into bins. Boosting goes round the
features in turn; each step fits a tiny tree to one feature's residuals and adds
it to that feature's lookup table. The strongest pairs of features then get
tables of their own. A score is the sum of one entry from each table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.llm.text_arrays import slices, text_bytes, word_hashes
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

FEATURES = ["words", "bytes_per_word", "upper", "digits", "symbols", "marks", "brackets", "breaks",
            "repeated_words", "same_as_previous", "repeated_lines"]
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
TRAINING_ROWS = 40_000


def text_features(column: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` for each text; a text without words has zeros."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    hashes, first = word_hashes(data, offsets)
    sizes, words = np.diff(offsets), np.diff(first)

    def share(members: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(members)] = True
        total = np.concatenate(([0], np.cumsum(table[data])))
        return np.diff(total[offsets]) / np.maximum(1, sizes)

    repeated, same, lines = np.zeros(n), np.zeros(n), np.zeros(n)
    breaks = np.flatnonzero(data == 10)
    for k in np.flatnonzero(words):
        own = hashes[first[k]:first[k + 1]]
        repeated[k] = 1 - len(np.unique(own)) / len(own)
        same[k] = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
        low, high = np.searchsorted(breaks, offsets[k]), np.searchsorted(breaks, offsets[k + 1])
        if high > low:
            text = data[offsets[k]:offsets[k + 1]].tobytes()
            found = text.split(b"\n")
            lines[k] = 1 - len(set(found)) / len(found)
    return np.stack([
        np.log1p(words), sizes / np.maximum(1, words), share(bytes(range(65, 91))), share(b"0123456789"), share(b"#$%&*@^~=+_\\"),
        share(b"!?"), share(b"|<>{}[]"), share(b"\n"), repeated, same, lines], axis=1)


@dataclass
class QualityModel:
    """Cut points and lookup tables; scores are chances of label 1."""

    cuts: list[np.ndarray]
    base: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, features[:, k], side="right") for k, c in enumerate(self.cuts)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.base + sum(self.tables[k][bins[:, k]] for k in range(bins.shape[1]))
        for (a, b), table in self.pairs.items():
            total = total + table[_coarse(bins[:, a]), _coarse(bins[:, b])]
        return _chance(total)


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree over ordered bins: split where the fit gains most until ``leaves`` are reached."""
    def gain(g: np.ndarray, w: np.ndarray) -> np.ndarray:
        return g * g / (w + 1.0)

    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        best = (1e-6, None, None)
        for low, high in parts:
            g, w = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
            gains = gain(g[:-1], w[:-1]) + gain(g[-1] - g[:-1], w[-1] - w[:-1]) - gain(g[-1], w[-1])
            if len(gains) and gains.max() > best[0]:
                best = (gains.max(), (low, high), low + int(gains.argmax()) + 1)
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    step = np.zeros(len(gradient))
    for low, high in parts:
        step[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + 1.0)
    return step


def fit(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost one small tree per feature and round, then tables for the strongest pairs."""
    cuts = [np.unique(np.quantile(features[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if len(features) else np.zeros(0)
            for k in range(len(FEATURES))]
    model = QualityModel(cuts)
    if not len(labels):
        return model
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model.base = float(np.log(mean / (1 - mean)))
    bins, total = model.bins(features), np.full(len(labels), model.base)
    for _ in range(ROUNDS):
        for k in range(len(FEATURES)):
            chance = _chance(total)
            step = RATE * _tree(np.bincount(bins[:, k], labels - chance, BINS),
                                np.bincount(bins[:, k], chance * (1 - chance), BINS))
            model.tables[k] += step
            total += step[bins[:, k]]

    coarse = _coarse(bins)
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(len(FEATURES)), 2)}

    def sums(pair: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        chance = _chance(total)
        return (np.bincount(cells[pair], labels - chance, PAIR_BINS**2),
                np.bincount(cells[pair], chance * (1 - chance), PAIR_BINS**2))

    gains = {pair: (g * g / (w + 1.0)).sum() for pair in cells for g, w in [sums(pair)]}
    chosen = sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(ROUNDS // 5):
        for pair in chosen:
            gradient, weight = sums(pair)
            step = RATE * gradient / (weight + 5.0)
            model.pairs[pair] += step.reshape(PAIR_BINS, PAIR_BINS)
            total += step[cells[pair]]
    return model


def describe(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ``features`` of every text (null: empty)."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = text_features(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(list(found), pa.list_(pa.float64()))], ["doc_id", "features"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, features array<double>")


def learn(described: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on labelled rows (``doc_id, label``), at most about ``rows`` of them.

    Above that bound a hash of the id picks the sample, so it is the same in
    every run. Null labels and ids are left out; a repeated id counts each time.
    Without any labelled row every score is 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    share = min(1.0, rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = described.join(picked, "doc_id").select("doc_id", "label", "features").orderBy("doc_id", "label").toPandas()
    features = np.stack(found["features"]) if len(found) else np.zeros((0, len(FEATURES)))
    return fit(features, found["label"].to_numpy(float))


def score(described: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the ``score`` of every described text, from 0 to 1."""
    tables = described.sparkSession.sparkContext.broadcast(model)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("features").flatten().to_numpy(zero_copy_only=False)
                found = tables.value.score(flat.reshape(batch.num_rows, len(FEATURES)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return described.mapInArrow(add_up, "doc_id long, score double")
