"""Text probabilities by a gated recurrent language model with a class-factored output."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import bounded_floor, pinned, text_bytes

#: Words the model tells apart, words in an output class, and units of its state.
MODEL_WORDS, CLASS_WORDS, UNITS = 4096, 64, 24
CLASSES = MODEL_WORDS // CLASS_WORDS
#: Other words share classes by their length and by whether they are plain ASCII.
TAIL_LENGTHS = 12
TAILS = 2 * TAIL_LENGTHS
#: Words whose counts travel to the tasks; the counts of all others are joined.
COMMON_WORDS = 200_000
#: Steps of a training window and of a scoring window, and texts trained on and scored side by side.
TRAIN_STEPS, SCORE_STEPS, TRAIN_BATCH, SCORE_BATCH = 64, 16, 64, 256
#: Tokens that a change of the weights rests on at least, also when few long texts are left.
LEAST_TRAINED = TRAIN_BATCH * TRAIN_STEPS // 4
#: Weights changed at once, so that they stay in a core's cache.
WEIGHTS_PIECE = 1 << 14
#: The end of a text, counted as a token; no word is empty.
END = b""


def _keep_freed_memory() -> None:
    """Free one large block, after which the C library keeps those of a window for the next instead of returning them."""
    np.empty(30 << 20, dtype=np.uint8)


def tail_class(word: bytes) -> int:
    return 2 * min((len(word) - 1) // 2, TAIL_LENGTHS - 1) + (not word.isascii())


def softmax_logs(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log softmax of the chosen row in every column, and the sum of each column's exponentials.

    ``logits`` is overwritten with these exponentials, scaled so that none overflows.
    """
    logits -= logits.max(axis=0)
    logs = logits[chosen, np.arange(len(chosen))]
    np.exp(logits, out=logits)
    sums = logits.sum(axis=0)
    return logs - np.log(sums), sums


@dataclass
class Lexicon:
    """What the tasks know of the corpus: the common words with their counts, and totals."""

    place: dict[bytes, int]
    counts: np.ndarray
    tail_tokens: np.ndarray
    tokens: int
    distinct: int

    def __post_init__(self) -> None:
        words = list(self.place)
        self.symbol = np.array(
            [i if i < MODEL_WORDS else MODEL_WORDS + tail_class(w) for i, w in enumerate(words)], dtype=np.int64
        )
        self.log_count = np.log10(self.counts + 1.0)

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Symbols of a text's tokens, places of its common words, and its other words."""
        return self.symbols([*text.lower().split(), END])

    def symbols(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        place = np.fromiter(map(self.place.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        rare = list(compress(words, (place < 0).tolist()))
        symbols = self.symbol[place] if len(self.symbol) else np.zeros(len(words), dtype=np.int64)
        symbols[place < 0] = [MODEL_WORDS + (tail_class(w) if w else 0) for w in rare]
        return symbols, place[place >= 0], rare


class RecurrentModel:
    """Gated recurrent unit that predicts the next token's class, then the word inside the class."""

    SHAPES = {
        "inputs": (MODEL_WORDS + TAILS, 3 * UNITS),
        "state": (UNITS, 3 * UNITS),
        "classes": (UNITS, CLASSES + TAILS),
        "class_bias": (CLASSES + TAILS,),
        "words": (CLASSES, CLASS_WORDS, UNITS),
        "word_bias": (CLASSES, CLASS_WORDS),
    }

    def __init__(self, flat: np.ndarray) -> None:
        self.flat, at = flat, 0
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, flat[at : at + size].reshape(shape))
            at += size

    @classmethod
    def size(cls) -> int:
        return sum(int(np.prod(shape)) for shape in cls.SHAPES.values())

    @classmethod
    def from_counts(cls, lexicon: Lexicon) -> RecurrentModel:
        """Small random weights, and biases that predict the corpus's word frequencies."""
        model = cls(np.random.default_rng(3).normal(0, 0.08, cls.size()).astype(np.float32))
        known = np.full(MODEL_WORDS, 0.1)
        known[: len(lexicon.counts[:MODEL_WORDS])] += lexicon.counts[:MODEL_WORDS]
        by_class = known.reshape(CLASSES, CLASS_WORDS)
        model.word_bias[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        totals = np.concatenate([by_class.sum(axis=1), lexicon.tail_tokens + 1.0])
        model.class_bias[:] = np.log(totals / totals.sum())
        return model

    def walk(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """States before and after every step of a window (step x text), the gates, and the state's part in them.

        Gates are kept apart (gate x step x text x unit): how much of the state stays, how much of it the new one sees, and the new one.
        """
        gates = np.empty((3, *inputs.shape, UNITS), dtype=self.flat.dtype)
        for gate, weights in zip(gates, np.split(self.inputs, 3, axis=1), strict=True):
            gate[:] = weights[inputs]
        weights = np.stack(np.split(self.state, 3, axis=1))
        # A sigmoid is half of one plus the hyperbolic tangent of half.
        gates[:2] *= 0.5
        weights[:2] *= 0.5
        past = np.empty_like(gates)
        states = np.empty((len(inputs) + 1, *state.shape), dtype=self.flat.dtype)
        states[0] = state
        for t, (before, after) in enumerate(zip(states[:-1], states[1:], strict=True)):
            held, shut, fresh = past[:, t], gates[:2, t], gates[2, t]
            np.matmul(before, weights, out=held)
            shut += held[:2]
            np.tanh(shut, out=shut)
            shut += 1
            shut *= 0.5
            np.multiply(shut[1], held[2], out=after)
            fresh += after
            np.tanh(fresh, out=fresh)
            np.subtract(before, fresh, out=after)
            after *= shut[0]
            after += fresh
        return states, gates, past[2]

    def log_chances(self, states: np.ndarray, targets: np.ndarray, grown: RecurrentModel | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target's class and word.

        With ``grown``, adds the loss's gradients to it and returns those of the states.
        """
        group = np.where(targets < MODEL_WORDS, targets // CLASS_WORDS, targets - MODEL_WORDS + CLASSES).astype(np.int16)
        order = group.argsort(kind="stable")
        group = group[order]
        ends = np.searchsorted(group, np.arange(CLASSES + 1))
        parts = [(c, slice(ends[c], ends[c + 1])) for c in np.flatnonzero(np.diff(ends)).tolist()]
        spots = targets[order[: ends[-1]]] % CLASS_WORDS
        # The last unit is always one, and its weights are the biases.
        own = np.ones((len(order), UNITS + 1), dtype=states.dtype)
        own[:, :UNITS] = states[order]
        classes = np.concatenate([self.classes, self.class_bias[None]])
        words = np.concatenate([self.words, self.word_bias[:, :, None]], axis=2)
        shares = classes.T @ own.T
        inside = np.empty((CLASS_WORDS, len(spots)), dtype=states.dtype)
        for c, part in parts:
            np.matmul(words[c], own[part].T, out=inside[:, part])
        logs, sums = softmax_logs(shares, group)
        word_logs, word_sums = softmax_logs(inside, spots)
        logs[: len(spots)] += word_logs
        total, pull = np.empty_like(logs), None
        total[order] = logs
        if grown:
            for chances, whole, chosen in ((shares, sums, group), (inside, word_sums, spots)):
                chances *= 1 / whole
                chances[chosen, np.arange(len(chosen))] -= 1
            change = shares @ own
            grown.classes += change[:, :UNITS].T
            grown.class_bias += change[:, UNITS]
            pulls = shares.T @ self.classes.T
            for c, part in parts:
                change = inside[:, part] @ own[part]
                grown.words[c] += change[:, :UNITS]
                grown.word_bias[c] += change[:, UNITS]
                pulls[part] += inside[:, part].T @ self.words[c]
            pull = np.empty_like(pulls)
            pull[order] = pulls
        return total, pull

    def gradients(self, symbols: np.ndarray, state: np.ndarray | None = None) -> np.ndarray:
        """Gradients of one batch of windows (window x step), back through all their steps.

        The windows start from ``state``, which then takes the states they end in.
        """
        grown = RecurrentModel(np.zeros_like(self.flat))
        inputs, targets = np.maximum(symbols[:, :-1].T, 0), symbols[:, 1:].T.ravel()
        states, gates, past = self.walk(inputs, np.zeros((len(symbols), UNITS), dtype=np.float32) if state is None else state)
        if state is not None:
            state[:] = states[-1]
        real = np.flatnonzero(targets >= 0)
        pulls = np.zeros(past.shape, dtype=self.flat.dtype)
        pulls.reshape(-1, UNITS)[real] = self.log_chances(states[1:].reshape(-1, UNITS)[real], targets[real], grown)[1]
        # How the gates' inputs move the state, for all steps at once; the way back then only scales it.
        keep, reset, fresh = gates
        new = (1 - keep) * (1 - fresh * fresh)
        moved = np.empty_like(gates)
        np.multiply((states[:-1] - fresh) * keep, 1 - keep, out=moved[0])
        np.multiply(new, reset, out=moved[2])
        np.multiply(moved[2] * past, 1 - reset, out=moved[1])
        weights = np.stack([part.T for part in np.split(self.state, 3, axis=1)])
        back = np.zeros_like(states[0])
        for t in range(len(inputs) - 1, -1, -1):
            back += pulls[t]
            pulls[t] = back
            moved[:, t] *= back
            back *= keep[t]
            for part in np.matmul(moved[:, t], weights):
                back += part
        before = states[:-1].reshape(-1, UNITS).T
        grown.state += np.concatenate([before @ part.reshape(-1, UNITS) for part in moved], axis=1)
        np.multiply(pulls, new, out=moved[2])
        read = inputs.ravel()[real].astype(np.int16)
        order = read.argsort(kind="stable")
        symbol, first = np.unique(read[order], return_index=True)
        rows = np.concatenate([part.reshape(-1, UNITS)[real[order]] for part in moved], axis=1)
        grown.inputs[symbol] = np.add.reduceat(rows, first, axis=0)
        grown.flat /= max(1, len(real))
        return grown.flat

    def text_scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of every text's classes and words, texts of like length walking side by side.

        Each text's state is carried from one window of steps to the next until the text ends.
        """
        sizes, total = np.array([len(t) for t in texts], dtype=np.int64), np.zeros(len(texts))
        order = (-sizes).argsort(kind="stable")
        for at in range(0, len(order), SCORE_BATCH):
            rows = order[at : at + SCORE_BATCH]
            state, last = np.zeros((len(rows), UNITS), dtype=np.float32), np.zeros(len(rows), dtype=np.int64)
            for first in range(0, int(sizes[rows[0]]), SCORE_STEPS):
                rows = rows[: np.searchsorted(-sizes[rows], -first, side="left")]
                goals = np.full((len(rows), min(SCORE_STEPS, int(sizes[rows[0]]) - first)), -1, dtype=np.int64)
                for goal, row in zip(goals, rows.tolist(), strict=True):
                    part = texts[row][first : first + SCORE_STEPS]
                    goal[: len(part)] = part
                inputs = np.concatenate([last[: len(rows), None], np.maximum(goals[:, :-1], 0)], axis=1)
                states = self.walk(inputs.T, state[: len(rows)])[0]
                state, last = states[-1], goals[:, -1]
                step, owner = np.nonzero(goals.T >= 0)
                logs, _ = self.log_chances(states[1:][step, owner], goals[owner, step])
                total[rows] += np.bincount(owner, logs, len(rows))
        return total


def _word_counts(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.column(0):
                counts.update(text.as_py().lower().split())
            counts[END] += len(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
            )

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _lexicon(counts: DataFrame) -> Lexicon:
    size = F.octet_length("word")
    tail = 2 * F.least(F.floor((size - 1) / 2), F.lit(TAIL_LENGTHS - 1)) + (F.length(F.col("word").cast("string")) < size).cast("int")
    tails = counts.groupBy(F.greatest(tail, F.lit(0)).cast("int").alias("tail")).agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    common = counts.where(F.col("n") >= bounded_floor(counts, "n", COMMON_WORDS)).toArrow().to_pylist()
    common.sort(key=lambda row: (row["word"] != END, -row["n"], row["word"]))
    tail_tokens = np.zeros(TAILS)
    for row in tails:
        tail_tokens[row["tail"]] += row["n"] + row["distinct"]
    for row in common[:MODEL_WORDS]:
        tail_tokens[tail_class(row["word"]) if row["word"] else 0] -= row["n"] + 1
    return Lexicon(
        {row["word"]: i for i, row in enumerate(common)},
        np.array([row["n"] for row in common], dtype=np.int64),
        tail_tokens,
        sum(row["n"] for row in tails),
        sum(row["distinct"] for row in tails),
    )


def _windows(texts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive windows of all texts, a batch of texts side by side, and the states to carry on.

    A text that ends makes room for the next one. Windows share their border
    token, the target of one and the input of the other; -1 fills short ones.
    """
    open_: list[np.ndarray] = []
    state = np.zeros((0, UNITS), dtype=np.float32)
    while True:
        going = [row for row, text in enumerate(open_) if len(text) > 1]
        open_ = [open_[row] for row in going]
        open_ += islice(texts, TRAIN_BATCH - len(open_))
        if not open_:
            return
        state = np.concatenate([state[going], np.zeros((len(open_) - len(going), UNITS), dtype=np.float32)])
        batch = np.full((len(open_), min(TRAIN_STEPS + 1, max(map(len, open_)))), -1, dtype=np.int64)
        for row, text in zip(batch, open_, strict=True):
            row[: len(text)] = text[: len(row)]
        yield batch, state
        open_ = [text[TRAIN_STEPS:] for text in open_]


def _trained_part(model: RecurrentModel, texts: Iterator[np.ndarray], rate: float) -> tuple[np.ndarray, int]:
    """Weights after one pass over whole texts by gradient steps scaled to their recent size, and the tokens learnt."""
    _keep_freed_memory()
    model, trained = RecurrentModel(model.flat.copy()), 0
    mean, square, steps = np.zeros_like(model.flat), np.zeros_like(model.flat), 0
    waiting, total = 0, np.zeros_like(model.flat)
    spare = np.empty(WEIGHTS_PIECE, dtype=model.flat.dtype)

    def learn(gradient: np.ndarray) -> None:
        nonlocal steps
        steps += 1
        pace, size = rate / (1 - 0.9**steps), (1 - 0.99**steps) ** -0.5
        for at in range(0, len(gradient), WEIGHTS_PIECE):
            now, recent, power, flat = (a[at : at + WEIGHTS_PIECE] for a in (gradient, mean, square, model.flat))
            change = spare[: len(now)]
            np.subtract(now, recent, out=change)
            change *= 0.1
            recent += change
            np.multiply(now, now, out=change)
            change -= power
            change *= 0.01
            power += change
            np.sqrt(power, out=change)
            change *= size
            change += 1e-6
            np.divide(recent, change, out=change)
            change *= pace
            flat -= change

    for batch, state in _windows(texts):
        tokens = int((batch[:, 1:] >= 0).sum())
        gradient = model.gradients(batch, state)
        trained += tokens
        if not waiting and tokens >= LEAST_TRAINED:
            learn(gradient)
            continue
        gradient *= tokens
        total += gradient
        waiting += tokens
        if waiting >= LEAST_TRAINED:
            learn(total / waiting)
            total[:], waiting = 0, 0
    if waiting:
        learn(total / waiting)
    return model.flat, trained


def _averaged(parts: DataFrame, fan_in: int = 16) -> np.ndarray | None:
    """Mean of the parts' weights by their tokens, a few parts per task until a few are left."""

    def mean(group: pd.DataFrame) -> pd.DataFrame:
        weights = group["tokens"].to_numpy(dtype=np.float64)
        flat = sum(w * np.frombuffer(f, dtype=np.float32) for w, f in zip(weights, group["flat"], strict=True)) / weights.sum()
        return pd.DataFrame({"part": [group["part"].min()], "tokens": [int(weights.sum())], "flat": [flat.astype(np.float32).tobytes()]})

    parts = pinned(parts)
    while (count := parts.count()) > fan_in:
        parts = pinned(parts.groupBy(F.pmod(F.xxhash64("part"), F.lit(-(-count // fan_in)))).applyInPandas(mean, parts.schema))
    rows = parts.toPandas()
    return np.frombuffer(mean(rows)["flat"][0], dtype=np.float32) if len(rows) else None


def train_model(docs: DataFrame, lexicon: Lexicon, rounds: int = 2, rate: float = 0.01) -> RecurrentModel:
    """Fit the model on every document of ``docs`` (row, text).

    Every round reads each document from start to end, in windows of
    ``TRAIN_STEPS`` tokens that carry the state on. Partitions learn side by
    side from the same weights and their results are averaged.
    """
    model, shared = RecurrentModel.from_counts(lexicon), docs.sparkSession.sparkContext.broadcast(lexicon)
    for _ in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast(model.flat)

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            known, parts = shared.value, []

            def read() -> Iterator[np.ndarray]:
                for batch in batches:
                    parts.append(batch.column(0)[0].as_py())
                    for text in batch.column(1):
                        yield known.symbols([END, *text.as_py().lower().split(), END])[0]

            flat, tokens = _trained_part(RecurrentModel(start.value), read(), rate)
            if tokens:
                arrays = [pa.array([parts[0]], pa.int64()), pa.array([tokens], pa.int64()), pa.array([flat.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=["part", "tokens", "flat"])

        flat = _averaged(docs.select("row", "text").mapInArrow(run, "part long, tokens long, flat binary"))
        model = RecurrentModel(flat.copy()) if flat is not None else model
    return model


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text: (key, n_tokens, n_known, train_tokens, base_score, score).

    Tokens are words between ASCII white space with A-Z lower-cased, then one
    end of text. ``base_score`` is the text's probability by word counts over
    all of ``training``, each count raised by one; ``n_known`` tells how many
    tokens occur there. ``score`` is that of the recurrent model, which reads
    each text from start to end. A word outside its vocabulary has the chance
    of its class times its share of the class's counts.

    Null and empty texts are one end token. Without training texts every word
    is unknown. Repeated rows and null keys are scored like others.
    """
    texts = docs.select(F.col(key).alias("key"), text_bytes(text).alias("text"))
    learnt = training.select(F.monotonically_increasing_id().alias("row"), text_bytes(text).alias("text"))
    counts = pinned(_word_counts(learnt))
    lexicon = _lexicon(counts)
    model = train_model(learnt, lexicon)
    spark = docs.sparkSession.sparkContext
    shared, weights = spark.broadcast(lexicon), spark.broadcast(model.flat)
    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _keep_freed_memory()
        known, net = shared.value, RecurrentModel(weights.value)
        shares = np.concatenate([np.zeros(MODEL_WORDS), np.log10(np.maximum(known.tail_tokens, 0) + 1)])
        for batch in batches:
            read = [known.read(t.as_py()) for t in batch.column(1)]
            logs = net.text_scores([symbols for symbols, _, _ in read]) / np.log(10)
            logs -= [shares[symbols].sum() for symbols, _, _ in read]
            columns = [
                batch.column(0),
                pa.array([len(symbols) for symbols, _, _ in read], pa.int64()),
                pa.array([len(place) for _, place, _ in read], pa.int64()),
                pa.array([float(known.log_count[place].sum()) for _, place, _ in read]),
                pa.array(logs + [float(known.log_count[place[place >= MODEL_WORDS]].sum()) for _, place, _ in read]),
                pa.array([[{"word": w, "times": n} for w, n in Counter(rare).items()] for _, _, rare in read], rare_type),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_tokens", "n_common", "counted", "scored", "rare"])

    schema = "key long, n_tokens long, n_common long, counted double, scored double, rare array<struct<word: binary, times: long>>"
    read = texts.select(F.col("key").cast("long"), "text").mapInArrow(run, schema)
    read = pinned(read.withColumn("row", F.monotonically_increasing_id()))
    rare = (
        read.select("row", F.inline("rare"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("rare_log"))
    )
    added, slots = F.coalesce("rare_log", F.lit(0.0)), float(lexicon.tokens + lexicon.distinct + 1)
    return read.join(rare, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + added - F.col("n_tokens") * F.log10(F.lit(slots))).alias("base_score"),
        (F.col("scored") + added).alias("score"),
    )
