"""Exact top-k search by inner product with the threshold algorithm.

Candidates lie in blocks.  A block keeps one sorted list per dimension and is read
from both ends of all lists at once, deeper step by step.  What has been read bounds
the score of every candidate not yet met; a query is done with the block once that
bound is below its kth best score.  Queries go through a block together, so scores of
newly met candidates come from one matrix product.  Each (query block, candidate
block) pair is a task of bounded size; a last ranking joins the blocks' answers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.llm.tables import read_table, stored

TOP = 20
SCALE = 64
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 2048
_NONE = -(1 << 62)
_ANSWER = "query_row long, query_id long, vec_id long, score long"


def whole_vectors(embedding: Column, scale: int = SCALE) -> Column:
    """Each component as the whole number below ``scale`` times it; null if the vector
    or a component is null or not finite."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.when(~bad, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def threshold_search(queries: np.ndarray, vectors: np.ndarray, top: int,
                     own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``top`` best vectors of each query, the first of
    equal ones first.  ``own`` is the position a query must skip, or -1."""
    count = len(vectors)
    order = np.argsort(vectors, axis=0, kind="stable")
    ranked = np.take_along_axis(vectors, order, axis=0)
    # Score and position in one number, so that sorting settles ties.
    best = np.full((len(queries), top), _NONE)
    open_, met, depth = np.arange(len(queries)), np.zeros(count, bool), min(count, 4 * top)
    while len(open_):
        near = np.unique(np.concatenate([order[:depth].ravel(), order[count - depth:].ravel()]))
        near = near[~met[near]]
        met[near] = True
        if len(near):
            score = np.rint(queries[open_] @ vectors[near].T).astype(np.int64)
            keyed = score * count + (count - 1 - near)
            keyed[own[open_][:, None] == near] = _NONE
            keyed = np.concatenate([best[open_], keyed], axis=1)
            best[open_] = -np.partition(-keyed, top - 1, axis=1)[:, :top]
        if met.all():
            break
        low, high = ranked[depth - 1], ranked[count - depth]
        bound = np.maximum(queries[open_], 0) @ high + np.minimum(queries[open_], 0) @ low
        worst = best[open_].min(axis=1)
        open_ = open_[(worst == _NONE) | (np.floor_divide(worst, count) <= bound)]
        depth = min(count, 2 * depth)
    best = -np.sort(-best, axis=1)
    position = np.where(best == _NONE, -1, count - 1 - best % count)
    return position, np.floor_divide(best, count)


def _search_block(top: int):
    def search(key, left: pa.Table, right: pa.Table) -> pa.Table:
        empty = pa.table({n: pa.array([], pa.int64()) for n in ("query_row", "query_id", "vec_id", "score")})
        if not len(left) or not len(right):
            return empty
        right = right.sort_by([("other_id", "ascending"), ("other_row", "ascending")])
        wide = len(right["other"][0])
        matrix = lambda c: c.combine_chunks().flatten().to_numpy().reshape(-1, wide)
        queries, vectors = matrix(left["vector"]), matrix(right["other"])
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * wide
        if largest < 2 ** 53:  # then doubles hold every score exactly
            queries, vectors = queries.astype(float), vectors.astype(float)
        rows = right["other_row"].to_numpy()
        where = np.argsort(rows)
        at = where[np.minimum(np.searchsorted(rows[where], left["row"].to_numpy()), len(rows) - 1)]
        own = np.where(rows[at] == left["row"].to_numpy(), at, -1)
        position, score = threshold_search(queries, vectors, top, own)
        found = position >= 0
        of = np.nonzero(found)[0]
        return pa.table({"query_row": left["row"].take(of), "query_id": left["vec_id"].take(of),
                         "vec_id": right["other_id"].take(position[found]), "score": score[found]})
    return search


def top_neighbours(vectors: DataFrame, queries: Column, top: int = TOP) -> DataFrame:
    """The ``top`` rows of highest inner product for each row that ``queries`` selects,
    among all other rows; ties go to the smaller vec_id.

    Rows without a vec_id or a ``vector`` take no part, and only vectors of one length
    are compared.  Repeated rows are candidates, and queries, of their own."""
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0))
    rows = stored(usable.select("vec_id", "vector", queries.alias("asks"),
                                F.monotonically_increasing_id().alias("row")), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-n // CANDIDATE_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    place = lambda parts: F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    key = ["size", "block", "query_block"]
    size = F.size("vector").alias("size")
    left = rows.where("asks").select("row", "vec_id", "vector", size, place(query_blocks).alias("query_block"),
                                     every(blocks).alias("block"))
    # With columns in common, Spark would drop those of the candidates when not all of the result is read.
    right = rows.select(F.col("row").alias("other_row"), F.col("vec_id").alias("other_id"), F.col("vector").alias("other"),
                        size, place(blocks).alias("block"), every(query_blocks).alias("query_block"))
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_search_block(top), _ANSWER)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, to judge an approximate index."""
    vectors = read_table(spark, path, "embeddings").select("vec_id", whole_vectors(F.col("embedding")).alias("vector"))
    return top_neighbours(vectors, F.col("vec_id") % 20 == 0)
