"""Packing tokenized documents into training sequences of one fixed size.

Packing is a cutting-stock problem: sequences are the stock and documents, which
only differ by length, the pieces cut from it.  What the documents need is a
histogram of at most ``SIZE`` lengths, however many documents there are.  Column
generation solves the linear program over patterns of lengths that fit into one
sequence: a knapsack priced by the dual values proposes the next pattern until none
would save anything worth having.  Whole uses of each pattern are taken from that
solution, and what rounding leaves, under one sequence per pattern, is filled by
subset sums.  Documents then take their places by rank among those of their length,
through ordinary joins.

A document longer than a sequence is first cut into full sequences and a rest.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.llm.bpe import encoder, tokenizer_json
from bandwise.llm.tables import read_table, stored
from bandwise.llm.words import text_slices

SIZE = 1024
# Column generation ends when its solution is within this share of the optimum.
GAP = 0.001
PROPOSALS = 200
_PIECES = ("doc_id long, start long, length int, ids_crc32 long, doc_tokens long, "
           "task int, number long")
_SLOT = pa.schema({"length": pa.int32(), "low": pa.int64(), "high": pa.int64(), "first": pa.int64(), "offset": pa.int64()})


def cut_documents(docs: DataFrame, definition: str, size: int = SIZE, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``size`` ids of every document, its end id included.
    ``number`` counts the pieces of one length that one task has written."""
    def cut(batches):
        worker, seen = encoder(definition), Counter()
        task, end = TaskContext.get().partitionId(), int(end_id).to_bytes(4, "little")
        for batch in text_slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), worker.encode_column(batch["text"])):
                ids += end
                for start in range(0, len(ids), 4 * size):
                    piece = ids[start:start + 4 * size]
                    length = len(piece) // 4
                    rows.append((doc_id, start // 4, length, zlib.crc32(piece), len(ids) // 4, task, seen[length]))
                    seen[length] += 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "number"]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)
    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def best_pattern(lengths: np.ndarray, prices: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The knapsack: how many of each length to put into one sequence for the
    highest total price."""
    price_of = np.full(size + 1, -1.0)
    price_of[lengths] = prices
    best, chosen = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        totals = best[room - 1::-1] + price_of[1:room + 1]
        k = int(totals.argmax())
        if totals[k] > best[room - 1]:
            best[room], chosen[room] = totals[k], k + 1
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(size + 1, np.int64), size
    while room > 0:
        counts[chosen[room]] += chosen[room] > 0
        room -= max(1, int(chosen[room]))
    return float(best[size]), counts[lengths]


def _product(matrix: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """``matrix @ pattern`` for a pattern of few lengths.  Plain sums, as the threads of a
    linear algebra library can stand still for good in a process that has forked, and
    starting Spark from Python forks it."""
    used = np.flatnonzero(pattern)
    return (matrix[:, used] * pattern[used]).sum(axis=1)


def starting_patterns(lengths: np.ndarray, demand: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A first solution: full patterns that favour long pieces, each used until one
    of its lengths is exhausted.  Every pattern exhausts another length, so together
    they form a basis; its inverse comes third.  No pattern holds a length exhausted
    before it, so each row of the inverse follows from those found earlier."""
    left, live = demand.copy(), np.ones(len(lengths), bool)
    columns, uses = np.zeros((len(lengths), len(lengths))), np.zeros(len(lengths))
    inverse = np.zeros_like(columns)
    prices = lengths * (1 + 3 * lengths / size)
    while live.any():
        open_ = np.flatnonzero(live)
        _, pattern = best_pattern(lengths[open_], prices[open_], size)
        lasts = np.full(len(open_), np.inf)
        np.divide(left[open_], pattern, out=lasts, where=pattern > 0)
        spent = open_[lasts.argmin()]
        inverse[spent] = -_product(inverse.T, columns[spent])
        inverse[spent, spent] = 1
        columns[open_, spent], uses[spent] = pattern, lasts.min()
        inverse[spent] /= columns[spent, spent]
        left[open_] -= lasts.min() * pattern
        live[spent] = False
    return columns, uses, inverse


def solve_patterns(lengths: np.ndarray, demand: np.ndarray, size: int,
                   gap: float = GAP, proposals: int = PROPOSALS) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns, counts per length) and how often to use each, as the
    linear program has it.  Any state of the program is a whole packing, so ending
    after ``proposals`` new patterns costs padding, never a piece."""
    columns, uses, inverse = starting_patterns(lengths, demand, size)
    fewest = (lengths * demand).sum() / size
    for _ in range(proposals):
        prices = inverse.sum(axis=0)
        if uses.sum() <= (1 + gap) * fewest:
            break
        value, pattern = best_pattern(lengths, prices, size)
        if value <= 1 + gap:
            break
        step = _product(inverse, pattern)
        ratio = np.full(len(step), np.inf)
        np.divide(uses, step, out=ratio, where=step > 1e-9)
        out = int(ratio.argmin())
        columns[:, out] = pattern
        uses -= ratio[out] * step
        uses[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    return columns, np.maximum(uses, 0)


def fill_sequences(left: Counter, size: int) -> list[list[int]]:
    """Sequences for a few remaining pieces: the longest, and the subset of the
    others that comes closest to filling what it leaves."""
    out = []
    while left := +left:
        first = max(left)
        room, left[first] = size - first, left[first] - 1
        reach, steps = 1, []
        for length in sorted(+left, reverse=True):
            for _ in range(min(left[length], room // length)):
                steps.append((length, reach))
                reach |= reach << length & (2 << room) - 1
            if reach >> room & 1:
                break
        at, taken = reach.bit_length() - 1, [first]
        for length, before in reversed(steps):
            if not before >> at & 1:
                taken.append(length)
                left[length] -= 1
                at -= length
        out.append(taken)
    return out


def plan_slots(histogram: dict[int, int], size: int = SIZE) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces shorter than ``size``: (length, first rank, end rank,
    sequence of the first rank, offset).  The number of rows depends on ``size``
    alone."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[k] for k in lengths.tolist()], float)
    columns, uses = solve_patterns(lengths, demand, size)
    left, patterns = Counter(histogram), []
    for column, times in zip(columns.T, np.floor(uses + 1e-6).astype(np.int64).tolist()):
        pieces = np.repeat(lengths, column.astype(np.int64)).tolist()
        need = Counter(pieces)
        times = min([times, *(left[k] // n for k, n in need.items())])
        if times:
            patterns.append((pieces, times))
            left.subtract({k: n * times for k, n in need.items()})
    patterns += [(pieces, 1) for pieces in fill_sequences(left, size)]
    slots, rank, sequence = [], defaultdict(int), 0
    for pieces, times in patterns:
        offset = 0
        for length in pieces:
            slots.append((length, rank[length], rank[length] + times, sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    return slots


def pack_documents(docs: DataFrame, definition: str, size: int = SIZE, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: where it lies in the document, its sequence
    and its offset there.  A null or empty text is packed as its end id alone; equal
    rows are packed each; an empty table gives no rows."""
    spark = docs.sparkSession
    pieces = stored(cut_documents(docs, definition, size, end_id), "pieces")
    counts = pieces.where(F.col("length") < size).groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0))), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    # As an Arrow table the plan needs no Python workers to become rows.
    slots = spark.createDataFrame(pa.Table.from_pylist(
        [dict(zip(_SLOT.names, slot)) for slot in plan_slots(histogram, size)], _SLOT))
    ranked = (pieces.join(counts.drop("pieces"), ["length", "task"])
              .withColumn("rank", F.col("number") + F.col("before")))
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= low AND rank < high").withColumn(
        "sequence_id", F.expr("first + rank - low"))
    # Full pieces are sequences of their own, numbered apart from the shared ones.
    full = pieces.where(F.col("length") == size).withColumn(
        "sequence_id", F.expr("(task + 1L) * 4294967296 + number")).withColumn("offset", F.lit(0).cast("long"))
    columns = ["doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
               "sequence_id", "offset"]
    return placed.select(*columns).unionByName(full.select(*columns))


def run_pack_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens for training."""
    return pack_documents(read_table(spark, path, "documents"), tokenizer_json())
