"""Benchmark passages in documents, found by edit distance through a random-walk embedding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import text_bytes
from panelforge.llm.licenses import plain_words

#: Benchmark items that travel to the tasks at once; more are searched block by block.
ITEM_BLOCK = 20_000
#: Sampled walk outputs in a bucket key, and the share of outputs that a match is expected to keep.
SAMPLES, KEPT_OUTPUTS = 2, 0.5


class PassageIndex:
    """Benchmark items as word sequences, bucketed by samples of their random-walk embedding.

    The walk reads a sequence three times as long as itself: each step outputs
    the current word and moves on if a random bit of that word and step says
    so. Two sequences a few edits apart fall back into step, so their outputs
    differ in few places. A repetition samples a few outputs as a bucket key;
    repetitions are added until a match shares a bucket with the wanted
    probability.
    """

    def __init__(self, items: list[tuple[int, bytes]], edit_share: float, recall: float) -> None:
        known = [(key, plain_words(text)) for key, text in items]
        known = [(key, words) for key, words in known if words]
        self.codes = {word: code for code, word in enumerate(dict.fromkeys(chain(*(w for _, w in known))), 1)}
        self.keys = np.array([key for key, _ in known], dtype=np.int64)
        self.sizes = np.array([len(words) for _, words in known], dtype=np.int64)
        self.edits = (self.sizes * edit_share).astype(np.int64)
        self.longest = int(self.sizes.max(initial=0))
        self.words = np.zeros((len(known), self.longest), dtype=np.int64)
        for row, (_, words) in enumerate(known):
            self.words[row, : len(words)] = [self.codes[w] for w in words]
        self.repetitions = ceil(log(1 - recall) / log(1 - KEPT_OUTPUTS**SAMPLES))
        rng = np.random.default_rng(7)
        self.bits = rng.integers(0, 2, (self.repetitions, 3 * self.longest, len(self.codes) + 1), dtype=np.uint8)
        self.sampled = np.sort(rng.random((self.repetitions, SAMPLES)), axis=1)
        self.run = int(min(-(-(self.sizes - self.edits) // (self.edits + 1)), default=1))
        self._index_runs()
        rows = np.arange(len(known))
        self.buckets = []
        for r in range(self.repetitions):
            keys = self.bucket_keys(r, self.words.ravel(), rows * self.longest, (rows + 1) * self.longest - 1, self.sizes, True)
            order = keys.argsort(kind="stable")
            self.buckets.append((keys[order], order))

    def _index_runs(self) -> None:
        """Every run of words that a match keeps unchanged somewhere, with its item and offset."""
        at = np.arange(self.longest - self.run + 1)
        row, offset = np.nonzero(at <= (self.sizes - self.run)[:, None])
        grams = self.hashed_runs(self.words.ravel(), row * self.longest + offset)
        order = grams.argsort(kind="stable")
        self.grams, self.gram_item, self.gram_offset = grams[order], row[order], offset[order]
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.grams & (len(self.seen) - 1)] = True

    def hashed_runs(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        mixed = np.zeros(len(at), dtype=np.uint64)
        for step in range(self.run):
            mixed = (mixed ^ codes[at + step].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed

    def bucket_keys(self, repetition: int, codes: np.ndarray, start: np.ndarray, stop: np.ndarray, size: np.ndarray, padded: bool = False) -> np.ndarray:
        """Sampled outputs of each window's walk, as one number with the window's size.

        Past its size, or past ``stop`` where the document ends, a window reads as unknown words.
        """
        wanted = (self.sampled[repetition] * (3 * size)[:, None]).astype(np.int64)
        key, place, bits = size.astype(np.uint64), np.zeros(len(start), dtype=np.int64), self.bits[repetition]
        for step in range(int(wanted.max(initial=-1)) + 1):
            word = np.where(place < size, codes[np.minimum(start + place, stop)], 0)
            for sample in range(SAMPLES):
                taken = wanted[:, sample] == step
                key[taken] = key[taken] * np.uint64(0x100000001B3) + word[taken].astype(np.uint64) + np.uint64(1)
            place += bits[step][word]
        return key

    def windows(self, codes: np.ndarray, doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, size) of item-sized windows around runs that some item holds unchanged."""
        if len(codes) < self.run or not len(self.grams):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        known = codes > 0
        full = known[: len(codes) - self.run + 1].copy()
        for step in range(1, self.run):
            full &= known[step : len(full) + step]
        at = np.flatnonzero(full)
        grams = self.hashed_runs(codes, at)
        maybe = self.seen[grams & np.uint64(len(self.seen) - 1)]
        at, grams = at[maybe], grams[maybe]
        lo, hi = np.searchsorted(self.grams, grams), np.searchsorted(self.grams, grams, side="right")
        times = hi - lo
        entry = np.repeat(lo - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        start = np.maximum(at - self.gram_offset[entry], first[doc[at]])
        found = np.unique(start * (self.longest + 1) + self.sizes[self.gram_item[entry]])
        return np.divmod(found, self.longest + 1)

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text index, item key, first word, last word, edits) of the best place of each item in each text."""
        get = self.codes.get
        coded = [[get(word, 0) for word in plain_words(text)] for text in texts]
        lengths = np.array([len(c) + 1 for c in coded], dtype=np.int64)
        codes = np.fromiter(chain.from_iterable(chain(c, (0,)) for c in coded), dtype=np.int64, count=int(lengths.sum()))
        last = np.cumsum(lengths) - 1
        first = last - lengths + 1
        doc = np.repeat(np.arange(len(texts)), lengths)
        start, size = self.windows(codes, doc, first, last)
        pairs = [np.zeros(0, dtype=np.int64)]
        for r, (keys, items) in enumerate(self.buckets):
            own = self.bucket_keys(r, codes, start, last[doc[start]], size)
            lo, hi = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
            times = hi - lo
            entry = np.repeat(lo - np.cumsum(times) + times, times) + np.arange(times.sum())
            pairs.append(np.unique(np.repeat(start, times) * len(self.keys) + items[entry]))
        start, item = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.keys)))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for size in np.unique(self.sizes[item]):
            chosen = self.sizes[item] == size
            own, rows = start[chosen], item[chosen]
            slack = int(self.edits[rows[0]])
            span = own[:, None] + np.arange(-slack, size + slack)
            inside = (span >= first[doc[own]][:, None]) & (span < last[doc[own]][:, None])
            window = np.where(inside, codes[np.clip(span, 0, len(codes) - 1)], -1)
            edits, begin, end = aligned(self.words[rows, :size], window)
            for k in np.flatnonzero(edits <= slack):
                at = own[k] - slack - first[doc[own[k]]]
                place = (int(edits[k]), int(at + begin[k]), int(at + end[k]))
                pair = (int(doc[own[k]]), int(self.keys[rows[k]]))
                best[pair] = min(place, best.get(pair, place))
        for (text, key), (edits, begin, end) in best.items():
            yield text, key, begin, end, edits


def aligned(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest word edits between each item and any part of its window: (edits, first, last place)."""
    places = np.arange(windows.shape[1] + 1)
    cost = np.zeros((len(items), len(places)), dtype=np.int64)
    begin = np.broadcast_to(places, cost.shape).copy()
    scale = len(places) + 1
    state = cost * scale + begin
    for word in items.T:
        turned = state[:, :-1] + (windows != word[:, None]) * scale
        state += scale
        state[:, 1:] = np.minimum(state[:, 1:], turned)
        state = np.minimum.accumulate(state - places * scale, axis=1) + places * scale
    end = state.argmin(axis=1)
    edits, begin = np.divmod(state[np.arange(len(items)), end], scale)
    return edits, begin, end - 1


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    recall: float = 0.99,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Benchmark items that documents contain: (key, item_key, first_word, last_word, edits).

    An item is contained where a part of the document differs from it in at
    most ``edit_share`` of its words, inserted, left out or changed; words are
    compared in lower case without punctuation. One row per document and item
    tells its closest place, words counted from 0. ``recall`` is the share of
    such places that the embedding's buckets aim to reach; every place found
    is verified exactly. Documents are searched whole.

    Null and empty documents and items match nothing; repeated rows match
    alike. Items are matched in blocks of a fixed number, so the benchmark may
    be of any size.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), text_bytes(text).alias("text"))
    items = benchmark.select(F.col(item_key).cast("long"), text_bytes(item_text)).where(F.col(item_key).isNotNull())
    schema = "doc long, item long, first_word long, last_word long, edits long"

    def search(block: list[tuple[int, bytes]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(block, edit_share, recall)
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for part in batched(range(len(ids)), 1000):
                    texts = batch.column(1).slice(part[0], len(part)).to_pylist()
                    found = [(ids[part[0] + t], *rest) for t, *rest in index.matches(texts)]
                    columns = list(zip(*found, strict=True)) or [()] * 5
                    names = ["doc", "item", "first_word", "last_word", "edits"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        return rows.mapInArrow(run, schema)

    blocks = batched(((r[0], bytes(r[1])) for r in items.toLocalIterator()), ITEM_BLOCK)
    found = [search(list(block)) for block in blocks] or [docs.sparkSession.createDataFrame([], schema)]
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"doc": key, "item": item_key})
