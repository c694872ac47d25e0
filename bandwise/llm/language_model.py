"""Document likelihood under a gated recurrent language model.

The model reads a document word by word and predicts each word, and the end, from its
state.  The output is factored: first the word's class, then the word within the class, so
the cost per word does not grow with the vocabulary.  The most frequent words have weights of
their own; each other word belongs to a class of rare words by its spelling, within which its
count decides.  Counts cover all training documents.

Training is truncated backpropagation through time in numpy, over every training document
once.  Each task trains on its own documents from common weights, and the mean over all
tasks, weighted by words, starts the next of ``ROUNDS``.  For scoring, the state is carried
from window to window, so a document of any length is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.tables import read_table, stored
from bandwise.llm.words import BLOCK, text_slices, utf8, word_spans

STATE, CLASSES, HEAD_WORDS = 16, 64, 4096
KNOWN_WORDS = 1 << 18  # counts that every task holds; those of rarer words are joined
WINDOW, LANES, RATE = 16, 512, 0.1
ROUNDS = (range(0, 1), range(1, 8))  # eighths of the training documents in each round
END = np.uint64(1)
SLICE = 48 * BLOCK
_SPELLINGS = 10


def held_out() -> Column:
    """Whether a document is kept from training, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, each document followed by its end; their spelling classes; and
    the documents' bounds in them."""
    hashes, starts, ends, bounds = word_spans(column)
    data, _ = utf8(column)
    # From one word to the next there is only white space besides, which is never wide.
    wide = np.maximum.reduceat(data[:ends[-1]], starts) >= 0x80 if len(starts) else np.zeros(0, bool)
    last = data[ends - 1]
    kind = np.select([last == ord("."), last == ord(","), last >= 0x80, ~np.isin(last | 32, range(97, 123))],
                     [1, 2, 3, 4], 0)
    spelling = (kind + 5 * wide).astype(np.int64)
    return np.insert(hashes, bounds[1:], END), np.insert(spelling, bounds[1:], 0), bounds + np.arange(len(bounds))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs``."""
    def count(batches):
        for batch in text_slices(batches, "text", SLICE):
            hashes, spelling, _ = document_words(batch["text"])
            words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(spelling[first].astype(np.int32)),
                                              pa.array(counts)], ["word", "spelling", "n"])
    return (docs.select("text").mapInArrow(count, "word long, spelling int, n long")
            .groupBy("word").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    words: np.ndarray      # known words, by hash
    counts: np.ndarray
    numbers: np.ndarray    # of the words with weights, else -1
    class_starts: np.ndarray
    rare_logs: np.ndarray  # log10 of each spelling class's share that a count of 0 has
    tokens: int
    distinct: int

    @property
    def head(self) -> int:
        return int(self.class_starts[-1])

    def look_up(self, hashes: np.ndarray, spelling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number in the model and its count, or -1 where that isn't known here."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        numbers = np.where(known, self.numbers[at], -1)
        return np.where(numbers < 0, self.head + spelling, numbers), np.where(known, self.counts[at], -1)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The known words are all that are frequent enough for at most ``KNOWN_WORDS`` to be."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    fits = [r["level"] for r, total in zip(levels, np.cumsum([r["words"] for r in levels])) if total <= KNOWN_WORDS]
    rows = counts.where(level >= min(fits, default=1 << 20)).toArrow()
    words, known = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    spelling = rows["spelling"].to_numpy()
    if END not in words:
        words, known, spelling = np.append(words, END), np.append(known, 0), np.append(spelling, 0)
    order = np.argsort(words)
    words, known, spelling = words[order], known[order], spelling[order]
    frequent = np.lexsort((words, -known))[:HEAD_WORDS]
    if END not in words[frequent]:
        frequent[-1] = np.searchsorted(words, END)
    numbers = np.full(len(words), -1)
    numbers[frequent] = np.arange(len(frequent))
    mass = np.cumsum(known[frequent] + 1.0)
    starts = np.flatnonzero(np.diff(np.floor(CLASSES * (mass - known[frequent] - 1) / mass[-1]), prepend=-1))
    totals = counts.groupBy("spelling").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    rare = np.ones(_SPELLINGS)
    for r in totals:
        rare[r["spelling"]] += r["n"] + r["words"]
    np.subtract.at(rare, spelling[frequent], known[frequent] + (known[frequent] > 0))
    return Vocabulary(words, known, numbers, np.append(starts, len(frequent)), -np.log10(np.maximum(rare, 1)),
                      sum(r["n"] for r in totals), sum(r["words"] for r in totals))


def first_weights(vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Small input weights, and outputs that start from the words' frequencies.  The last row of
    an output's weights does not depend on the state."""
    draw = np.random.default_rng(0).standard_normal
    head, starts = vocabulary.head, vocabulary.class_starts
    counts = np.zeros(head)
    counts[vocabulary.numbers[vocabulary.numbers >= 0]] = vocabulary.counts[vocabulary.numbers >= 0]
    classes = np.append(np.add.reduceat(counts + 1, starts[:-1]), 10 ** -vocabulary.rare_logs)
    weights = {
        "input": draw((head + _SPELLINGS, 3 * STATE)) * 0.3, "gates": draw((STATE, 3 * STATE)) / np.sqrt(STATE),
        "class": np.vstack([np.zeros((STATE, len(classes))), np.log(classes / classes.sum())]),
        "word": np.vstack([np.zeros((STATE, head)), np.log(counts + 1)])}
    return {k: v.astype(np.float32) for k, v in weights.items()}


class Model:
    """Holds a state as one column per text, so that numpy works on long rows."""

    def __init__(self, vocabulary: Vocabulary, weights: dict[str, np.ndarray]):
        self.starts = vocabulary.class_starts
        self.class_of = np.append(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)),
                                  len(self.starts) - 1 + np.arange(_SPELLINGS)).astype(np.uint16)
        self.weights = {k: v.copy() for k, v in weights.items()}
        self.squares = {k: np.full(v.shape, 1e-6, np.float32) for k, v in weights.items()}

    def step(self, state: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after ``words``, and what its gradient needs."""
        read = np.ascontiguousarray(self.weights["input"][words].T)
        back = self.weights["gates"].T @ state
        gates = np.tanh(0.5 * (read[:2 * STATE] + back[:2 * STATE])) * 0.5 + 0.5
        keep, reset = gates[:STATE], gates[STATE:]
        new = np.tanh(read[2 * STATE:] + reset * back[2 * STATE:])
        return new + keep * (state - new), keep, reset, new, back[2 * STATE:]

    def choose(self, name: str, part: slice, inputs: np.ndarray, chosen: np.ndarray, learn: bool):
        """The log probability of what was ``chosen`` from a ``part`` of an output; with ``learn``
        also the states' gradient, after the weights have taken their step."""
        weights, rows = self.weights[name][:, part], np.arange(len(chosen))
        odds = inputs @ weights
        result = odds[rows, chosen]
        with np.errstate(over="ignore"):
            np.exp(odds, out=odds)
        ones = np.ones(odds.shape[1], np.float32)
        total = odds @ ones
        if not (total.min() > 1e-30 and total.max() < 1e30):  # too small or large for exp: relative to the largest
            odds = inputs @ weights
            top = odds.max(axis=1)
            np.exp(odds - top[:, None], out=odds)
            total, result = odds @ ones, result - top
        result -= np.log(total)
        if not learn:
            return result, None
        odds[rows, chosen] -= total
        share = 1 / total[:, None]
        slope = odds @ weights[:STATE].T * share
        self.learn(name, (inputs * share).T @ odds, np.s_[:, part])
        return result, slope

    def predict(self, states: np.ndarray, words: np.ndarray, learn: bool = False):
        """The log probability of each word; with ``learn`` also the states' gradient, after
        the output weights have taken their step."""
        of = self.class_of[words]
        order = np.argsort(of, kind="stable")
        of, words = of[order], words[order]
        inputs = np.ones((len(words), STATE + 1), np.float32)
        inputs[:, :STATE] = states.T[order]
        logs, slope = self.choose("class", np.s_[:], inputs, of, learn)
        bounds = np.searchsorted(of, np.arange(len(self.starts)))
        for a, b, first, last in zip(bounds, bounds[1:], self.starts, self.starts[1:]):
            if a == b or last - first == 1:
                continue
            inside, steeper = self.choose("word", np.s_[first:last], inputs[a:b], words[a:b] - first, learn)
            logs[a:b] += inside
            if learn:
                slope[a:b] += steeper
        back = np.argsort(order)
        return logs[back], slope[back].T if learn else None

    def learn(self, name: str, gradient: np.ndarray, part=np.s_[:]) -> None:
        """A step against the gradient, shorter where earlier ones were large."""
        squares = self.squares[name][part] + gradient * gradient
        self.squares[name][part] = squares
        self.weights[name][part] -= RATE * gradient / np.sqrt(squares)

    def train_window(self, state: np.ndarray, words: np.ndarray, end: int) -> np.ndarray:
        """One window of all lanes, forth and back; returns the state after it."""
        states, traces = [], []
        for row in words:
            states.append(state)
            state, *trace = self.step(state, row)
            traces.append(trace)
            state = state * (row != end)
        _, slopes = self.predict(np.concatenate(states, axis=1), words.ravel(), learn=True)
        slopes = np.ascontiguousarray(slopes.reshape(STATE, *words.shape).swapaxes(0, 1))
        back, gates, inputs = np.zeros_like(state), self.weights["gates"], []
        total = np.zeros_like(gates)
        for t in range(len(words) - 1, -1, -1):
            keep, reset, new, mixed = traces[t]
            back = back * (words[t] != end)
            d_new = back * (1 - keep) * (1 - new * new)
            d_keep = back * (states[t] - new) * keep * (1 - keep)
            d_reset = d_new * mixed * reset * (1 - reset)
            inputs.append(np.concatenate([d_keep, d_reset, d_new]))
            d_gates = np.concatenate([d_keep, d_reset, d_new * reset])
            total += states[t] @ d_gates.T
            back = back * keep + gates @ d_gates + slopes[t]
        self.learn("gates", total)
        read = words[::-1].ravel()
        order = np.argsort(read, kind="stable")
        first = np.flatnonzero(np.diff(read[order], prepend=-1))
        by_word = np.ascontiguousarray(np.concatenate(inputs, axis=1).T)[order]
        self.learn("input", np.add.reduceat(by_word, first), read[order][first])
        return state


def train_task(vocabulary: Vocabulary, weights: dict, batches) -> tuple[dict, int]:
    """Trains on all documents of one task; returns its weights times its words, and those."""
    model, seen = Model(vocabulary, weights), 0
    end = int(vocabulary.numbers[np.searchsorted(vocabulary.words, END)])
    for batch in text_slices(batches, "text", SLICE):
        hashes, spelling, _ = document_words(batch["text"])
        words, _ = vocabulary.look_up(hashes, spelling)
        lanes = int(np.clip(len(words) // (200 * WINDOW), 4, LANES))
        steps = -(-len(words) // lanes)
        # Documents lie end to end in the lanes; ends fill up the last one.
        table = np.append(words, np.full(lanes * steps - len(words), end)).reshape(lanes, steps).T
        state = np.zeros((STATE, lanes), np.float32)
        for at in range(0, steps, WINDOW):
            state = model.train_window(state, np.ascontiguousarray(table[at:at + WINDOW]), end)
        seen += len(words)
    return {k: v.astype(np.float64) * seen for k, v in model.weights.items()}, seen


def train(docs: DataFrame, vocabulary: Broadcast) -> dict[str, np.ndarray]:
    """Weights after every document of ``docs`` has been learned from once."""
    weights = first_weights(vocabulary.value)

    def run(batches):
        total, seen = train_task(vocabulary.value, weights, batches)
        if seen:
            flat = np.concatenate([v.ravel() for v in total.values()])
            yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary()), pa.array([seen])], ["total", "seen"])
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(8))
    add = lambda a, b: (a[0] + b[0], a[1] + b[1])
    for eighths in ROUNDS:
        chosen = docs.where(part.between(eighths[0], eighths[-1])).select("text")
        tasks = chosen.mapInArrow(run, "total binary, seen long").rdd.map(
            lambda r: (np.frombuffer(r["total"]), r["seen"]))
        total, seen = tasks.treeAggregate((0.0, 0), add, add, depth=3)
        if seen:
            ends = np.cumsum([v.size for v in weights.values()])[:-1]
            weights = {k: (part_.reshape(v.shape) / seen).astype(np.float32)
                       for (k, v), part_ in zip(weights.items(), np.split(total, ends))}
    return weights


def score_words(model: Model, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The log10 probability of each document.  All documents advance together, longest
    first, and leave when they end."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    result = np.zeros(len(sizes))
    state, waiting, size = np.zeros((STATE, len(sizes)), np.float32), [], 0
    for t, n in enumerate(active.tolist()):
        read = words[starts[:n] + t]
        state = state[:, :n]
        waiting.append((state, read))
        size += n
        if size >= 1 << 14 or t == len(active) - 1:
            logs, _ = model.predict(np.concatenate([s for s, _ in waiting], axis=1), np.concatenate([w for _, w in waiting]))
            lane = np.concatenate([np.arange(len(w)) for _, w in waiting])
            result += np.bincount(lane, logs, len(result))
            waiting, size = [], 0
        state = model.step(state, read)[0]
    back = np.empty(len(result))
    back[order] = result / np.log(10)
    return back


def score_documents(docs: DataFrame) -> DataFrame:
    """Per document: its words with the end, how many of them training documents have, its
    log10 probability by word frequency alone (``base_score``) and by the model (``score``).

    The model never learns from documents :func:`held_out`.  A null or empty text is an end
    alone; repeated rows each get a row; extra columns are left out."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", held_out().alias("held_out"))
    training = docs.where("NOT held_out")
    counts = stored(count_words(training), "word-counts")
    vocabulary = build_vocabulary(counts)
    shared = spark.sparkContext.broadcast(vocabulary)
    weights = spark.sparkContext.broadcast(train(training, shared))

    def score(batches):
        known = shared.value
        model = Model(known, weights.value)
        divisor = np.log10(known.tokens + known.distinct + 1)
        for batch in text_slices(batches, "text", SLICE):
            hashes, spelling, bounds = document_words(batch["text"])
            words, count = known.look_up(hashes, spelling)
            total = lambda x: np.add.reduceat(x, bounds[:-1]) if len(x) else x
            logs = np.log10(np.maximum(count, 0) + 1.0)
            rare = words >= known.head
            inside = np.where(rare, logs + known.rare_logs[np.where(rare, words - known.head, 0)], 0)
            joined = count < 0
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(joined)])[bounds], pa.int32()),
                                             pa.array(hashes[joined].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(np.diff(bounds)), pa.array(total((count > 0).astype(np.int64))),
                 pa.array(total(logs - divisor)), pa.array(score_words(model, words, bounds) + total(inside)), lists],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])
    scored = docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                                    "score double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    # Words too rare for every task to know add the logarithm of their count to both scores.
    found = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    more = found.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_log"))
    known, log = F.coalesce("more_known", F.lit(0)), F.coalesce("more_log", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + known).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + log).alias("base_score"),
        (F.col("score") + log).alias("score"))


def run_document_likelihood(spark: SparkSession, path: str) -> DataFrame:
    """How likely each document is as running text, to sort out odd ones."""
    return score_documents(read_table(spark, path, "documents"))
