"""Passages that repeat across documents, found by collinear chaining.

Seeds are runs of ``SEED`` words.  Of every ``WINDOW`` neighbouring ones the smallest hash is
kept, so any two texts that share ``SEED + WINDOW - 1`` words in a row share a seed there.
Each occurrence of a seed is matched with its first one, that in the smallest document, and
with the one in the document before, which may share more of the passage; so the matches stay
linear however often a passage occurs.  The matches of two documents are
chained where both positions grow, at a cost for gaps, with a Fenwick tree; chains are then
aligned word by word and extended at both ends, which finds passages with small changes too,
and split where the texts differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.llm.tables import few_enough, read_table, stored
from bandwise.llm.words import text_slices, window_hashes, word_hashes, word_spans

SEED, WINDOW = 6, 10
MIN_WORDS = 50
GAP_COST = 0.1
MISMATCH_COST = 3
MAX_DROP = 30
OWN_WORDS = 5
CHAINS_PER_COPY = 10_000
PASSAGE = ("doc_id long, doc_key long, first_word long, end_word long, source_doc_id long, "
           "source_first_word long, source_end_word long, matched_words long")


def document_key() -> Column:
    """Tells documents apart; equal rows are one document."""
    return F.xxhash64("doc_id", "text")


def seed_positions(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen seeds of a document: hash and first word."""
    seeds = window_hashes(words, SEED)
    if not len(seeds):
        return seeds, np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(seeds, min(WINDOW, len(seeds)))
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return seeds[at], at


def find_seeds(docs: DataFrame) -> DataFrame:
    def seeds(batches):
        for batch in text_slices(batches, "text"):
            hashes, bounds = word_hashes(batch["text"])
            found = [seed_positions(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
            of = np.repeat(np.arange(len(found)), [len(at) for _, at in found])
            join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(join([s for s, _ in found], np.uint64).view(np.int64)), batch["doc_id"].take(pa.array(of)),
                 batch["doc_key"].take(pa.array(of)), pa.array(join([a for _, a in found], np.int64).astype(np.int32))],
                ["seed", "doc_id", "doc_key", "at"])
    return docs.select("doc_id", document_key().alias("doc_key"), "text").mapInArrow(
        seeds, "seed long, doc_id long, doc_key long, at int")


def _neighbours(batches):
    """Matches the seeds of one sorted partition with their first occurrence and with the
    last one in the document before.  Rows of the partition's first seed are ``open``, as
    earlier partitions may hold more of it; ``edge`` rows are what later ones need to know."""
    place = ["doc_id", "doc_key", "at"]
    carried = opening = None
    for batch in batches:
        if not len(batch):
            continue
        skip = len(carried) if carried else 0
        rows = pa.Table.from_batches([*(carried.to_batches() if carried else []), batch]).combine_chunks()
        seed, doc, at = (rows[n].to_numpy() for n in ("seed", "doc_key", "at"))
        opening = seed[0] if opening is None else opening
        index = np.arange(len(seed))
        new_seed = np.append(True, seed[1:] != seed[:-1])
        new_doc = new_seed | np.append(True, doc[1:] != doc[:-1])
        first = np.maximum.accumulate(np.where(new_seed, index, 0))
        before = np.maximum.accumulate(np.where(new_doc, index, 0)) - 1
        known = before >= first
        again = np.append(False, ~new_doc[1:] & (at[1:] == at[:-1]))
        keep = np.flatnonzero((index >= skip) & ~again & (known | (seed == opening)))
        ends = np.unique([first[-1], before[-1] if known[-1] else first[-1], len(seed) - 1])
        yield _matched(rows, keep, np.where(known, first, -1)[keep], np.where(known, before, -1)[keep], seed[keep] == opening, place)
        carried = rows.take(pa.array(ends))
    if carried:
        none = np.full(len(carried), -1)
        yield _matched(carried, np.arange(len(carried)), none, none, none < 0, place, edge=True)


def _matched(rows: pa.Table, at: np.ndarray, first: np.ndarray, before: np.ndarray, open_: np.ndarray, place: list[str],
             edge: bool = False) -> pa.RecordBatch:
    def places(index):
        taken = rows.select(place).take(pa.array(index, mask=index < 0)).combine_chunks()
        return pa.StructArray.from_arrays([_column(taken, n) for n in place], place, mask=pa.array(index < 0))
    return pa.RecordBatch.from_arrays(
        [_column(rows.take(pa.array(at)), "seed"), places(at), places(first), places(before), pa.array(open_), pa.array(np.full(len(at), edge))],
        ["seed", "place", "first", "before", "open", "edge"])


def _column(rows: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(rows[name].chunks) if rows[name].num_chunks else pa.array([], rows.schema.field(name).type)


def match_seeds(seeds: DataFrame) -> DataFrame:
    """Each occurrence of a seed with its first one and with that in the document before.
    Seeds are sorted by range, so one that occurs very often is spread over many tasks; the
    few rows at the ends of the partitions then link them."""
    order = ["seed", "doc_id", "doc_key", "at"]
    place = "struct<doc_id: long, doc_key: long, at: int>"
    found = stored(seeds.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _neighbours, f"seed long, place {place}, first {place}, before {place}, open boolean, edge boolean"), "matches")
    edges = found.where("edge").groupBy("seed").agg(F.sort_array(F.collect_set("place")).alias("edges")).agg(
        F.map_from_entries(F.collect_list(F.struct("seed", "edges")))).scalar()
    rows = found.where("NOT edge")
    earlier = lambda edges: F.filter(edges, lambda e: F.struct(e["doc_id"], e["doc_key"]) < F.struct("place.doc_id", "place.doc_key"))
    linked = rows.where("open").select("place", "first", "before", F.try_element_at(edges, F.col("seed")).alias("edges")).select(
        "place", F.least("first", F.get(earlier(F.slice("edges", 1, 1)), F.lit(0))).alias("first"),
        F.coalesce("before", F.array_max(earlier("edges"))).alias("before"))
    both = rows.where("NOT open").select("place", "first", "before").unionByName(linked)
    return both.select("place", F.explode(F.array_distinct(F.array("first", "before"))).alias("source")).where("source IS NOT NULL")


def chain_matches(at: np.ndarray, source_at: np.ndarray) -> list[np.ndarray]:
    """Chains of one or more matches, as positions in the given arrays.  A chain's score is the words
    its seeds cover less ``GAP_COST`` per word between them, on both sides.  With that cost
    split between the two ends of a gap, the best match to continue is a maximum over all
    smaller source positions, which the Fenwick tree holds."""
    if len(at) == 1:
        return [np.zeros(1, np.int64)]
    order = np.lexsort((-source_at, at))
    rank = (np.unique(source_at, return_inverse=True)[1] + 1).tolist()
    far = (GAP_COST * (at + source_at)).tolist()
    tree = [(-np.inf, -1)] * (max(rank) + 1)
    score, before = [0.0] * len(far), [-1] * len(far)
    for i in order.tolist():
        k, best = rank[i] - 1, (-np.inf, -1)
        while k > 0:
            best = max(best, tree[k])
            k &= k - 1
        gain = best[0] - far[i]
        score[i], before[i] = SEED + max(gain, 0.0), best[1] if gain > 0 else -1
        k, entry = rank[i], (score[i] + far[i], i)
        while k < len(tree):
            tree[k] = max(tree[k], entry)
            k += k & -k
    used, chains = set(), []
    for i in sorted(range(len(score)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def _reach(same: np.ndarray) -> int:
    """How far to extend over words that are the ``same`` or not."""
    if same.all():
        return len(same)
    score = np.cumsum(np.where(same, 1, -MISMATCH_COST))
    return int(score.argmax()) + 1 if score.max() > 0 else 0


def equal_words(words: np.ndarray, source: np.ndarray, at: np.ndarray, source_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the equal words along a chain, extended at both ends, are in both texts."""
    a, b = int(at[0]), int(source_at[0])
    n = min(a, b)
    last = int(at[-1])
    if last - a == int(source_at[-1]) - b and (len(at) < 3 or (at - source_at == a - b).all()):
        # All matches have one distance, so one comparison does for the whole chain.
        size = min(len(words) - a, len(source) - b)
        same = words[a - n:a + size] == source[b - n:b + size]
        start, end = n - _reach(same[:n][::-1]), n + last - a
        places = np.flatnonzero(same[start:end + _reach(same[end:])]) + (a - n + start)
        return places, places + (b - a)
    left = _reach((words[a - n:a] == source[b - n:b])[::-1])
    runs = [(a - left, b - left, left)]
    for i, j, i2, j2 in zip(at.tolist(), source_at.tolist(), at[1:].tolist(), source_at[1:].tolist()):
        n = k = min(i2 - i, j2 - j)
        if i2 - i != j2 - j:  # words were added or left out: where most words agree on either side of it
            ahead = np.cumsum(words[i:i + n] == source[j:j + n])
            behind = np.cumsum((words[i2 - n:i2] == source[j2 - n:j2])[::-1])[::-1]
            k = int((np.append(0, ahead) + np.append(behind, 0)).argmax())
        runs += [(i, j, k), (i2 - n + k, j2 - n + k, n - k)]
    a, b = int(at[-1]), int(source_at[-1])
    n = min(len(words) - a, len(source) - b)
    runs.append((a, b, _reach(words[a:a + n] == source[b:b + n])))
    places, others = (np.concatenate([np.arange(r[side], r[side] + r[2]) for r in runs]) for side in (0, 1))
    same = words[places] == source[others]
    return places[same], others[same]


def split_passages(places: np.ndarray, others: np.ndarray) -> list[slice]:
    """Parts of the equal words of a chain that are passages: an equal word counts 1, one that
    differs ``-MISMATCH_COST``, and a passage ends at its highest score once that has fallen
    by more than ``MAX_DROP``.  So at least three in four of its words are equal."""
    lost = np.maximum(places[1:] - places[:-1], others[1:] - others[:-1]) - 1
    gaps = np.flatnonzero(lost)
    ends = [0, *(gaps + 1).tolist(), len(places)]
    sizes, costs = [b - a for a, b in zip(ends, ends[1:])], [*(MISMATCH_COST * lost[gaps]).tolist(), 0]
    parts, k = [], 0
    while k < len(sizes):
        score, best, last = 0, 0, k
        for m in range(k, len(sizes)):
            score += sizes[m]
            if score > best:
                best, last = score, m
            score -= costs[m]
            if score <= 0 or best - score > MAX_DROP:
                break
        parts.append(slice(ends[k], ends[last + 1]))
        k = last + 1
    return parts


def align_chain(words: np.ndarray, source: np.ndarray, at: np.ndarray, source_at: np.ndarray, min_words: int) -> list[tuple]:
    """The passages of ``min_words`` equal words that a chain stands for: bounds in both
    texts, equal words, and the spans to cut, which spare ``OWN_WORDS`` or more on end
    that only this text has."""
    places, others = equal_words(words, source, at, source_at)
    found = []
    if len(places) < min_words:
        return found
    for part in split_passages(places, others):
        p, q = places[part], others[part]
        if len(p) >= min_words:
            breaks = np.flatnonzero(p[1:] - p[:-1] > OWN_WORDS)
            cuts = zip([int(p[0]), *p[breaks + 1].tolist()], [*p[breaks].tolist(), int(p[-1])])
            found.append((int(p[0]), int(p[-1]) + 1, int(q[0]), int(q[-1]) + 1, len(p),
                          [{"first_word": first, "end_word": last + 1} for first, last in cuts]))
    return found


def _chains(batches):
    for batch in batches:
        rows = []
        for k, matches in enumerate(batch["matches"]):
            at, source_at = (matches.values.field(n).to_numpy().astype(np.int64) for n in ("at", "source_at"))
            rows += [(k, at[c], source_at[c]) for c in chain_matches(at, source_at)]
        of = pa.array([k for k, _, _ in rows], pa.int64())
        kept = ["doc_id", "doc_key", "source_doc_id", "source_key"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[n].take(of) for n in kept), pa.array([a for _, a, _ in rows], pa.list_(pa.int64())),
             pa.array([b for _, _, b in rows], pa.list_(pa.int64()))], [*kept, "at", "source_at"])


def _word_codes(batches):
    for batch in text_slices(batches, "text"):
        hashes, bounds = word_hashes(batch["text"])
        codes = (hashes >> np.uint64(48)).astype("<u2").tobytes()
        yield pa.RecordBatch.from_arrays([batch["doc_key"], pa.array(
            [codes[2 * a:2 * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.binary())], ["doc_key", "codes"])


def with_nearby_words(chains: DataFrame, docs: DataFrame, reach: int) -> DataFrame:
    """Chains with the words around them in both texts, two bytes each: ``ours`` from word
    ``our_start`` on, ``theirs`` from ``their_start``.

    Whole texts never travel, and only the codes of documents with chains are kept.  A text that
    very many others copy from is repeated, so that its chains can spread over many tasks."""
    involved = chains.select(F.explode(F.array("doc_key", "source_key")).alias("doc_key")).distinct()
    codes = docs.select(document_key().alias("doc_key"), "text").mapInArrow(_word_codes, "doc_key long, codes binary")
    codes = stored(codes.join(involved, "doc_key", "left_semi").dropDuplicates(["doc_key"]), "word-codes")
    copied = stored(chains.groupBy("source_key").agg(F.count("*").alias("chains")).where(F.col("chains") > CHAINS_PER_COPY)
              .select("source_key", F.ceil(F.col("chains") / CHAINS_PER_COPY).alias("copies")), "often-copied")
    copied = few_enough(copied)

    def around(at: str, start: str) -> Column:
        size = F.element_at(at, -1) - F.col(start) + SEED + reach
        return F.substring("codes", (2 * F.col(start) + 1).cast("int"), (2 * size).cast("int"))

    start = lambda at: F.greatest(F.get(at, F.lit(0)) - reach, F.lit(0).cast("long"))
    placed = (chains.withColumn("our_start", start("at")).withColumn("their_start", start("source_at"))
              .join(copied, "source_key", "left")
              .withColumn("copy", F.pmod("doc_key", F.coalesce("copies", F.lit(1).cast("long")))).drop("copies"))
    sources = codes.withColumnRenamed("doc_key", "source_key").join(copied, "source_key", "left").select(
        "source_key", "codes", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("copies", F.lit(1).cast("long")) - 1)).alias("copy"))
    theirs = placed.join(sources, ["source_key", "copy"]).select(
        *chains.columns, "our_start", "their_start", around("source_at", "their_start").alias("theirs"))
    return theirs.join(codes, "doc_key").select(*theirs.columns, around("at", "our_start").alias("ours"))


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All codes of a column of words, and the bounds of each row's."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) // 2
    return np.frombuffer(data, "<u2") if data else np.empty(0, np.uint16), bounds


def _parts(values: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """The values of each row, one after the other."""
    bounds = bounds.tolist()
    return (values[a:b] for a, b in zip(bounds, bounds[1:]))


def may_hold_passage(batch: pa.RecordBatch, min_words: int) -> np.ndarray:
    """Which chains can be a passage.  Where all matches have one distance, only words at that
    distance are ever compared, and at least ``min_words`` of them must be equal."""
    if not len(batch):
        return np.zeros(0, bool)
    at, source_at = batch["at"], batch["source_at"]
    ends = at.offsets.to_numpy().astype(np.int64)
    base, source_base = int(ends[0]), int(source_at.offsets[0].as_py())
    shift = at.values.to_numpy()[base:ends[-1]] - source_at.values.to_numpy()[source_base:source_base + ends[-1] - base]
    ends -= base
    straight = np.logical_and.reduceat(shift == np.repeat(shift[ends[:-1]], np.diff(ends)), ends[:-1])
    ours, bounds = _codes(batch["ours"])
    theirs, source_bounds = _codes(batch["theirs"])
    # How much later the same place is in our words than in theirs.
    later = shift[ends[:-1]] - batch["our_start"].to_numpy() + batch["their_start"].to_numpy()
    first, source_first = bounds[:-1] + np.maximum(later, 0), source_bounds[:-1] + np.maximum(-later, 0)
    size = np.where(straight, np.maximum(np.minimum(bounds[1:] - first, source_bounds[1:] - source_first), 0), 0)
    stops = np.cumsum(size)
    step = np.arange(stops[-1]) - np.repeat(stops - size, size)
    equal = np.append(0, np.cumsum(ours[np.repeat(first, size) + step] == theirs[np.repeat(source_first, size) + step]))
    return ~straight | (equal[stops] - equal[stops - size] >= min_words)


def _aligned(min_words: int):
    spans = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())]))

    def aligned(batches):
        names = [f.split()[0] for f in PASSAGE.split(", ")] + ["cuts"]
        for batch in batches:
            batch = batch.filter(pa.array(may_hold_passage(batch, min_words)))
            rows = []
            lists = [_parts(*_codes(batch[n])) for n in ("ours", "theirs")]
            lists += [_parts(batch[n].values.to_numpy(), batch[n].offsets.to_numpy()) for n in ("at", "source_at")]
            lists += [batch[n].to_pylist() for n in ("our_start", "their_start")]
            for k, (ours, theirs, at, source_at, start, source_start) in enumerate(zip(*lists)):
                for a, a2, b, b2, matched, cuts in align_chain(ours, theirs, at - start, source_at - source_start, min_words):
                    rows.append((k, a + start, a2 + start, b + source_start, b2 + source_start, matched,
                                 [{name: word + start for name, word in cut.items()} for cut in cuts]))
            of, a, a2, b, b2, matched, cuts = zip(*rows) if rows else [()] * 7
            of, a, a2, b, b2, matched = (pa.array(c, pa.int64()) for c in (of, a, a2, b, b2, matched))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(of), batch["doc_key"].take(of), a, a2, batch["source_doc_id"].take(of), b, b2,
                 matched, pa.array(cuts, spans)], names)
    return aligned


def _passages(docs: DataFrame, min_words: int) -> DataFrame:
    """``repeated_passages`` with the spans to cut.

    A chain is followed for ``reach`` words beyond its matches.  A passage that goes on for that
    long from a match has ``min_words`` equal ones there, as its score never falls by more than
    ``MAX_DROP``; what lies further on has matches of its own."""
    reach = -(-((1 + MISMATCH_COST) * min_words + MAX_DROP) // MISMATCH_COST)
    matches = match_seeds(stored(find_seeds(docs), "seeds"))
    paired = matches.groupBy(*(F.col(f"{side}.{n}").alias(name) for side, n, name in (
        ("place", "doc_id", "doc_id"), ("place", "doc_key", "doc_key"), ("source", "doc_id", "source_doc_id"),
        ("source", "doc_key", "source_key")))).agg(
        F.collect_list(F.struct(F.col("place.at").alias("at"), F.col("source.at").alias("source_at"))).alias("matches"))
    chains = stored(paired.mapInArrow(_chains, "doc_id long, doc_key long, source_doc_id long, source_key long, "
                                               "at array<long>, source_at array<long>"), "chains")
    found = with_nearby_words(chains, docs, reach).mapInArrow(
        _aligned(min_words), PASSAGE + ", cuts array<struct<first_word: long, end_word: long>>")
    longer_first = Window.partitionBy("doc_key").orderBy(
        "first_word", F.desc("end_word"), F.desc("matched_words"), "source_doc_id", "source_first_word")
    reached = F.max("end_word").over(longer_first.rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("reached", reached).where("reached IS NULL OR end_word > reached").drop("reached")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage of a document that an earlier one, by doc_id, has too, with at
    least ``min_words`` equal words: its words, from ``first_word`` up to ``end_word``, and
    those of the source.  Text that differs ends a passage, unless it is short.

    Documents without repeated passages have no row, and so have null, empty and short
    texts.  Of passages within one another only the longest counts.  Equal rows are one
    document; extra columns are left out."""
    return _passages(docs, min_words).drop("cuts")


def _cut_words(text: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for one, cuts in zip(text, spans.to_pylist()):
        if not cuts:
            out.append(one.as_py())
            continue
        _, starts, _, _ = word_spans(pa.array([one.as_py()]))
        raw = one.as_py().encode()
        starts, kept, done = [*starts.tolist(), len(raw)], [], 0
        for cut in sorted(cuts, key=lambda c: c["first_word"]):
            kept.append(raw[done:max(done, starts[cut["first_word"]])])
            done = max(done, starts[cut["end_word"]])
        out.append(b"".join([*kept, raw[done:]]).decode())
    return pa.array(out, pa.string())


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated passage left only in its first document, and with
    ``n_chars`` corrected where there is such a column.  Text between two passages stays.
    Documents of which nothing is left go; all others stay."""
    spans = _passages(docs, min_words).groupBy("doc_key").agg(F.flatten(F.collect_list("cuts")).alias("spans"))
    # Spark would cut every text twice, for the filter and for the result, if it took the function for repeatable.
    cut = F.arrow_udf(_cut_words, "string").asNondeterministic()
    repeats = F.when(F.col("spans").isNotNull(), F.col("document.text"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), document_key().alias("doc_key"))
    changed = rows.join(spans, "doc_key", "left").select(
        "document", "spans", F.when(F.col("spans").isNull(), F.col("document.text")).otherwise(
            cut(repeats, F.col("spans"))).alias("rest"))
    column = {"text": F.col("rest"), "n_chars": F.char_length("rest")}
    return changed.where(F.col("spans").isNull() | F.col("rest").rlike(r"[^\x20\x09-\x0D]")).select(*(
        (F.when(F.col("spans").isNull(), F.col("document")[c]).otherwise(column[c].cast(docs.schema[c].dataType))
         if c in column else F.col("document")[c]).alias(c) for c in docs.columns))


def run_repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(read_table(spark, path, "documents"))
