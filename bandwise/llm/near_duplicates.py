"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct shingles of five words.  Documents with equal
sets are one from the start.  Sets that agree on the smallest hashes of a band, under as
many hash functions, are candidates.  Of the ``MINIMA`` smallest hashes of a candidate only
the lowest bit is kept, packed into a few numbers; counting equal bits, less those
equal by chance, estimates how similar two sets are, and pairs that pass are
confirmed on their full sets.

A band may bring thousands of sets together, so its pairs are not written out: each set is
first compared with the band's best connected one, mostly the text the others were copied
from, and then only sets of a band that are still in different groups are compared with
each other.  No set, pair or partner is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.graph import components
from bandwise.llm.tables import few_enough, read_table, stored
from bandwise.llm.words import mix, text_slices, window_hashes, word_hashes

SHINGLE = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_MINIMA = 32, 4
MINIMA = 1024
# Over three standard deviations of an estimate at the threshold.
ESTIMATE_MARGIN = 0.07
# Sets of a band that one task compares with others.
BLOCK_MEMBERS = 4096
_FACTORS = (mix(np.arange(1, MINIMA + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_set(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a document, as sorted hashes.  Fewer words than a shingle
    make one of their own."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest hash of a set under each of ``count`` hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(count, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 256):
        np.minimum(least, (values[start:start + 256] * _FACTORS[:count]).min(axis=0), out=least)
    return least


def band_keys(shingles: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima(shingles, BANDS * BAND_MINIMA).astype(np.uint64).reshape(BANDS, -1).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def packed_minima(shingles: np.ndarray) -> np.ndarray:
    """The lowest bit of each minimum, once all its bits bear on it, side by side."""
    low = minima(shingles, MINIMA) * np.uint32(0x9E3779B1) >> np.uint32(31)
    return np.packbits(low.astype(np.uint8)).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *values])))


def _sets(column: pa.Array):
    hashes, bounds = word_hashes(column)
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles = shingle_set(hashes[a:b])
        yield shingles, int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart by all their columns; equal rows are one document."""
    columns = [docs[c] for c in docs.columns]
    return F.xxhash64(*columns, *(c.isNull() for c in columns))


def sign_documents(docs: DataFrame) -> DataFrame:
    """Per document, the size of its set, the set's number (null if empty) and its bands."""
    def sign(batches):
        for batch in text_slices(batches, "text"):
            sets = list(_sets(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], pa.array([len(s) for s, _ in sets], pa.int64()),
                 pa.array([k if len(s) else None for s, k in sets], pa.int64()),
                 _lists([band_keys(s) if len(s) else _NO_KEYS for s, _ in sets])],
                ["doc_id", "row_key", "n_shingles", "set_id", "bands"])
    return docs.select("doc_id", row_key(docs).alias("row_key"), "text").mapInArrow(
        sign, "doc_id long, row_key long, n_shingles long, set_id long, bands array<long>")


_NO_KEYS = np.empty(0, np.int64)


def list_shingles(docs: DataFrame) -> DataFrame:
    """The full set behind each ``set_id`` of ``docs``, and its packed minima."""
    def shingles(batches):
        for batch in text_slices(batches, "text"):
            sets = [(s, k) for s, k in _sets(batch["text"]) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([k for _, k in sets], pa.int64()),
                                              _lists([s.view(np.int64) for s, _ in sets]),
                                              _lists([packed_minima(s) for s, _ in sets])],
                                             ["set_id", "shingles", "minima"])
    return docs.select("text").mapInArrow(shingles, "set_id long, shingles array<long>, minima array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed minima: the share of equal bits, less
    those equal by chance."""
    differing = F.lit(0)
    for k in range(MINIMA // 64):
        differing = differing + F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k))))
    return 1 - 2 * differing / MINIMA  # half of the minima that differ have equal bits


def confirm_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"in_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("in_a", "in_b")).alias("shared"),
                         (F.size("in_a") + F.size("in_b")).alias("total"))
    return shared.where(100 * F.col("shared") >= SIMILARITY_PERCENT * (F.col("total") - F.col("shared"))).select("a", "b")


def cross_group_pairs(placed: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share a band but not their group; ``placed`` has ``band``,
    ``set_id``, its group ``root`` and the columns to compare.

    Members of a band's largest group are never paired with each other: only the others
    look for partners, in blocks of the band, so that a band of any size is spread over tasks."""
    groups = placed.groupBy("band", "root").agg(F.count("*").alias("members"))
    bands = groups.groupBy("band").agg(F.max(F.struct("members", "root"))["root"].alias("largest"),
                                       F.ceil(F.sum("members") / BLOCK_MEMBERS).alias("blocks"), F.count("*").alias("groups"))
    open_ = placed.join(bands.where("groups > 1"), "band")
    compared = [c for c in placed.columns if c not in ("band", "root", "set_id")]
    side = lambda rows, name: rows.select("band", "block", F.col("set_id").alias(name), F.col("root").alias(f"root_{name}"),
                                          F.col("largest").alias(f"largest_{name}"), *(F.col(c).alias(f"{c}_{name}") for c in compared))
    few = open_.where("root != largest").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    all_ = open_.withColumn("block", F.pmod("set_id", "blocks"))
    pairs = side(few, "a").join(side(all_, "b"), ["band", "block"]).where("root_a != root_b")
    # Two sets outside the largest group meet twice.
    return pairs.where("root_b = largest_b OR a < b")


def link_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every set linked to another one; ``sets`` has one row per
    set_id with its bands and the ``row_key`` of one of its documents."""
    close = lambda a, b: estimated_similarity(F.col(a), F.col(b)) >= SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(shared, "band"), "band-members")
    reach = members.groupBy("set_id").agg(F.sum("members").alias("reach"))
    involved = stored(reach.join(sets, "set_id"), "band-sets")
    texts = docs.select("text", row_key(docs).alias("row_key")).join(few_enough(involved.select("row_key")), "row_key", "left_semi")
    shingles = stored(list_shingles(texts).join(involved.select("set_id"), "set_id", "left_semi")
                      .dropDuplicates(["set_id"]), "shingle-sets")

    signed = lambda name: shingles.select(F.col("set_id").alias(name), F.col("minima").alias(f"of_{name}"))
    leaders = members.join(involved.select("set_id", "reach"), "set_id").groupBy("band").agg(
        F.max(F.struct("reach", "set_id"))["set_id"].alias("leader"))
    led = members.join(leaders, "band").where("set_id != leader").select(
        F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()
    led = led.join(signed("a"), "a").join(signed("b"), "b").where(close("of_a", "of_b")).select("a", "b")
    links = confirm_links(led, shingles).checkpoint()
    groups = components(links)

    placed = (members.select("band", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    placed = placed.join(shingles.select("set_id", "minima"), "set_id").join(involved.select("set_id", "bands"), "set_id")
    # Two sets may share many bands; the first of those yields the pair.
    rest = cross_group_pairs(placed).where(close("minima_a", "minima_b")).where(
        "get(array_intersect(bands_a, bands_b), 0) = band").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = confirm_links(rest.distinct(), shingles).checkpoint()
    return groups if more.isEmpty() else components(links.unionByName(more))


def _group_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``row_key``, ``n_shingles`` and ``first``, the document of its
    group with the smallest doc_id (null without shingles).  A missing doc_id comes last."""
    signed = stored(sign_documents(docs), "signed-documents")
    one = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    sets = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(one).alias("first"), F.first("bands").alias("bands"))
    sets = stored(sets.select("set_id", "first", "first.row_key", "bands"), "document-sets")
    groups = link_sets(sets, docs)
    rooted = sets.select("set_id", "first").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    # A root has a row of its own, so the smallest id of a group meets in a partial minimum.
    named = rooted.groupBy("root").agg(F.min("first").alias("first"))
    labels = rooted.select("set_id", "root").join(named, "root").select("set_id", "first")
    return signed.select("doc_id", "row_key", "n_shingles", "set_id").join(labels, "set_id", "left").drop("set_id")


def link_documents(docs: DataFrame) -> DataFrame:
    """Per document, its number of shingles and the smallest doc_id among all documents it
    is linked to, through any number of links.

    A null text, or one without words, has no shingles and is linked with nothing.  Repeated
    rows each get a row.  A null doc_id never names a group.  Extra columns are left out."""
    return _group_documents(docs.select("doc_id", "text")).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def keep_first_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest
    doc_id, with all its columns.  Of documents that share a doc_id or have none, one stays too.
    Documents without words stay, but equal rows only once.

    Texts stay where they are as long as the keys of the rows to drop are few enough to be
    sent to every executor."""
    grouped = stored(_group_documents(docs).select("row_key", F.col("first.row_key").alias("kept_key")), "grouped-documents")
    dropped = grouped.where("row_key != kept_key").select("row_key").distinct()
    repeated = grouped.where("kept_key IS NULL OR row_key = kept_key").groupBy("row_key").count().where("count > 1").select("row_key")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), row_key(docs).alias("row_key"))
    rest = rows.join(few_enough(dropped), "row_key", "left_anti")
    if not repeated.isEmpty():
        rest = rest.join(repeated, "row_key", "left_anti").unionByName(
            rest.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return rest.select("document.*")


def run_near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of near-duplicate documents and which one of each to keep."""
    linked = link_documents(read_table(spark, path, "documents"))
    return linked.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
