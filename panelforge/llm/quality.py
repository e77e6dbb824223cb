"""Document quality scores by histogram gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import text_bytes

_BYTES = np.arange(256)
#: Byte classes whose share of a text is a statistic.
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, [ord(c) for c in ".,"]),
        np.isin(_BYTES, [ord(c) for c in "!#$%&*+/<=>@[]^_`{|}~\\"]),
        np.isin(_BYTES, [9, 10, 11, 12, 13]),
        _BYTES >= 128,
    ],
    axis=1,
).astype(np.float64)
STATISTICS = 15


def text_statistics(text: bytes) -> list[float]:
    """Length, wording, repetition and character statistics of a whole text; zeros for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    n, counts = len(words), Counter(words)
    shares = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ _CLASSES / len(text)
    lines = text.split(b"\n")
    plain_ends = sum(word[-1:].isalpha() or word[-1] >= 128 for word in counts)
    return [
        *shares,
        log1p(n),
        len(text) / n,
        max(map(len, counts)),
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n,
        plain_ends / len(counts),
        n / len(lines),
        len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one depth, flattened: inner nodes in heap order, then one value per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive label, all rows walking a tree together."""
        total, at = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15
) -> BoostedTrees:
    """Boost trees on binned statistics by the logistic loss's gradients and curvatures.

    Without rows the score is one half; with one label only it is that
    label's smoothed share.
    """
    n, width = rows.shape if len(rows) else (0, STATISTICS)
    start = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not n or labels.min() == labels.max():
        return BoostedTrees(feature, threshold, leaf, start)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T, strict=True)], axis=1)
    total = np.full(n, start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            sums = [
                np.bincount(cell, np.repeat(w, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                for w in (gradient, curve)
            ]
            left, whole = [s[:, :, :-1] for s in sums], [s[:, :, -1:] for s in sums]
            worth = [g * g / (h + 1) for g, h in (left, [w - s for w, s in zip(whole, left, strict=True)], whole)]
            gain = (worth[0] + worth[1] - worth[2]).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            useful = gain[np.arange(nodes), best] > 1e-6
            column, cut = np.divmod(best, bins - 1)
            feature[t, first : first + nodes] = column
            threshold[t, first : first + nodes] = np.where(useful, cuts[column, cut], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
        sums = [np.bincount(node - inner, w, inner + 1) for w in (gradient, curve)]
        leaf[t] = rate * sums[0] / (sums[1] + 1)
        total += leaf[t, node - inner]
    return BoostedTrees(feature, threshold, leaf, start)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most_rows: int = 20_000
) -> BoostedTrees:
    """Fit the trees on the labelled documents.

    At most ``most_rows`` of them are used, picked by the hash of their key,
    so the sample that reaches the driver is bounded. Null labels are left
    out; a key that repeats counts as often as it occurs.
    """
    chosen = (
        labels.select(F.col(key).alias("id"), F.col(label).cast("double").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(most_rows)
    )
    texts = docs.select(F.col(key).alias("id"), text_bytes(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([text_statistics(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], names=["label", "statistics"])

    sample = (
        texts.join(F.broadcast(chosen), "id")
        .select("label", "text")
        .mapInArrow(run, "label double, statistics array<double>")
        .toArrow()
    )
    rows = np.array(sample.column("statistics").to_pylist(), dtype=np.float64).reshape(-1, STATISTICS)
    return fit_trees(rows, sample.column("label").to_numpy())


def quality_score(model: BoostedTrees, text: str = "text") -> Column:
    """Score of each whole text in a column; null and empty texts are scored by their zero statistics."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([text_statistics(t.as_py()) for t in texts]).reshape(-1, STATISTICS)))

    return scored(text_bytes(text))
