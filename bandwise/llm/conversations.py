"""Repairs the structure of conversations at the least cost, and says what was done.

A conversation should be an optional system turn and then pairs of a user and an assistant turn.
Turns are kept, given another role, deleted or inserted, each at a price.  What matters of a turn is
its role and its fault, one letter, so a conversation is a short string, and many share
long parts of it.  Re-Pair replaces the most frequent pair of letters by a new one, over and
over.  For every letter, old or new, a matrix holds the cheapest edits between any two states of
the wanted order; that of a new letter is the min-plus product of the two that it stands for, so
common parts are solved once for all conversations that have them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States of a repaired conversation: nothing yet, a system, a user, an assistant turn last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
CHUNK = 4096
REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal"]

# The edits of a part: a letter each, or a pair of parts.  Joining two parts copies nothing.
Rope = str | tuple
Matrix = list[dict[int, tuple[int, Rope]]]


def spelled(rope: Rope) -> str:
    parts, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            todo += [part[1], part[0]]
    return "".join(parts)


def cheaper(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    """Whether ``a`` costs less, or as much with edits that come first in the alphabet.  Edits of
    one part that cost the same never start with one another, so what follows cannot turn this round."""
    if b is None or a[0] != b[0]:
        return b is None or a[0] < b[0]
    return spelled(a[1]) < spelled(b[1])


def times(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product: the cheapest edits of two parts, one after the other."""
    out = [{} for _ in a]
    for row, result in zip(a, out):
        for middle, (cost, edits) in row.items():
            for end, (more, others) in b[middle].items():
                joined = cost + more, (edits, others) if edits and others else edits or others
                if cheaper(joined, result.get(end)):
                    result[end] = joined
    return out


def insertions() -> Matrix:
    """Turns put in before a given one; more than two would only lead back."""
    once = [{end: (INSERT, "I") for role in "ua" for start, end in MOVES[role].items() if start == k} for k in range(4)]
    none = [{k: (0, "")} for k in range(4)]
    either = [none[k] | once[k] for k in range(4)]
    return times(either, either)


def turn_matrix(letter: str) -> Matrix:
    """The edits of one turn: ``d`` must be deleted; others are the initial of their role, or
    ``x``, in upper case if the text is cut off."""
    out = [{k: (DELETE, "D")} for k in range(4)]
    extra = TRUNCATED if letter.isupper() else 0
    options = [] if letter == "d" else [(REROLE + extra, "R", MOVES[r]) for r in "ua"] + [(extra, "K", MOVES.get(letter.lower(), {}))]
    for cost, name, moves in options:
        for start, end in moves.items():
            if cheaper((cost, name), out[start].get(end)):
                out[start][end] = cost, name
    return times(insertions(), out)


def pair_rules(text: np.ndarray, least: int) -> tuple[np.ndarray, dict[int, tuple[int, int]]]:
    """Re-Pair: ``text`` with its most frequent pairs replaced by new symbols, and what these
    stand for.  Symbols below 0 are never replaced.  It ends when no pair occurs ``least`` times."""
    rules, symbol = {}, int(text.max(initial=0)) + 1
    while len(text) > 1:
        free = (text[:-1] >= 0) & (text[1:] >= 0)
        pairs, counts = np.unique((text[:-1] << 32 | text[1:])[free], return_counts=True)
        if not len(pairs) or counts.max() < least:
            break
        a, b = int(pairs[counts.argmax()]) >> 32, int(pairs[counts.argmax()]) & 0xFFFFFFFF
        at = np.flatnonzero((text[:-1] == a) & (text[1:] == b))
        if a == b:  # of a run, every second place
            starts = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - starts) % 2 == 0]
        text[at] = symbol
        text = np.delete(text, at + 1)
        rules[symbol] = a, b
        symbol += 1
        least = max(least, len(text) // 1000)
    return text, rules


def cheapest_edits(conversations: list[str]) -> list[tuple[int, str]]:
    """Cost and edits, a letter each, of every conversation, given as its turns' letters."""
    joined = np.frombuffer("\n".join(conversations).encode(), np.uint8).astype(np.int64)
    text, rules = pair_rules(np.where(joined == ord("\n"), -1, joined), 2)
    matrices = {k: turn_matrix(chr(k)) for k in np.unique(joined).tolist() if k != ord("\n")}
    for symbol, (a, b) in rules.items():  # in the order they were made, so both parts are known
        matrices[symbol] = times(matrices[a], matrices[b])
    last, results = insertions(), []
    for part in np.split(text, np.flatnonzero(text < 0)):
        state = [{EMPTY: (0, "")}]
        for symbol in part[part >= 0].tolist():
            state = times(state, matrices[symbol])
        ends = times(state, last)[0]
        best = None
        for end in (EMPTY, ASSISTANT):
            if end in ends and cheaper(ends[end], best):
                best = ends[end]
        results.append((best[0], spelled(best[1])))
    return results


def _solved(batches):
    for batch in batches:
        letters = batch["letters"].dictionary_encode()
        edits = cheapest_edits(letters.dictionary.to_pylist()) if len(batch) else []
        cost, audit = (pa.array([e[k] for e in edits], t).take(letters.indices) for k, t in ((0, pa.int64()), (1, pa.string())))
        yield pa.RecordBatch.from_arrays([*batch.drop_columns(["letters"]).columns, cost, audit],
                                         [*(n for n in batch.schema.names if n != "letters"), "cost", "audit"])


def judged_turns(turns: DataFrame) -> DataFrame:
    """Turns by conversation in their order, ``place`` from 1 on, each with its first fault."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    said = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    content = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(content == "", "blank").when(F.row_number().over(said) > 1, "duplicate")
             .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return rows.withColumn("place", F.row_number().over(order).cast("long")).withColumn("fault", fault)


def _letter() -> Column:
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*MOVES), initial).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)


def diagnose(judged: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation the number of each fault and the cheapest edits.  Turns are reduced to a
    letter each, and long conversations are put together from chunks of letters."""
    order = Window.partitionBy("conv_id").orderBy("place")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))
    rows = judged.select("conv_id", "place", "turn", "fault", _letter().alias("letter"), (~pair.isin("su", "ua", "au")).alias("wrong"),
                         new_turn.alias("new_turn"))
    in_order = lambda name, value: F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(name, value))), lambda x: x[value]), "")
    chunks = rows.groupBy("conv_id", F.floor(F.col("place") / CHUNK).alias("chunk")).agg(
        in_order("place", "letter").alias("letters"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.count_if("new_turn").alias("turns"), F.count_if("wrong").alias("illegal"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in REPORT[1:4]))
    gaps = F.coalesce((F.max("high") - F.min("low") + 1).cast("long") - F.sum("turns"), F.lit(0).cast("long"))
    found = chunks.groupBy("conv_id").agg(in_order("chunk", "letters").alias("letters"), gaps.alias("gaps"),
                                          *(F.sum(name).alias(name) for name in REPORT[1:]))
    if conversations is not None:
        wanted = conversations.select(F.col("conv_id").alias("wanted_id")).distinct()
        found = wanted.join(found, F.col("wanted_id").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("wanted_id").alias("conv_id"), F.coalesce("letters", F.lit("")).alias("letters"),
            *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in REPORT))
    kind = turns_type(judged)
    return found.select("conv_id", "letters", *REPORT).mapInArrow(
        _solved, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in REPORT) + ", cost long, audit string")


def turns_type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def _applied(batches):
    """Carries out the edits on turns in order.  A conversation starts with a row of place 0 that
    holds its edits, which is passed on."""
    audit, at, conversation, place, after = "", 0, None, 0, ""

    def inserted(out):
        nonlocal at, place, after
        while at < len(audit) and audit[at] == "I":
            at, place, after = at + 1, place + 1, "assistant" if after == "user" else "user"
            out.append((conversation, place, after, "", None))

    names = ["conv_id", "place", "role", "text", "audit"]
    for batch in batches:
        out = []
        for conv_id, number, role, text, edits in zip(*(batch[c].to_pylist() for c in names)):
            if number == 0:
                audit, at, conversation, place, after = edits, 0, conv_id, 0, ""
                out.append((conv_id, 0, None, None, edits))
                inserted(out)
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                place, after = place + 1, role if edit == "K" else "assistant" if after == "user" else "user"
                out.append((conversation, place, after, text, None))
            inserted(out)
        columns = zip(*out) if out else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, batch.schema.field(n).type) for c, n in zip(columns, names)], names)


def apply_edits(judged: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """The repaired turns by conversation in order, after a row of place 0 for each.  Turns stream
    past their conversation's edits, so no conversation is held in memory."""
    nothing = lambda name: F.lit(None).cast("string").alias(name)
    heads = diagnosed.select("conv_id", F.lit(0).cast("long").alias("place"), nothing("role"), nothing("text"), "audit")
    rows = judged.select("conv_id", "place", "role", "text", nothing("audit")).unionByName(heads)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _applied, f"conv_id {turns_type(judged)}, place long, role string, text string, audit string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after the cheapest repair: conv_id, place, role, text.

    Rows are taken by turn, a missing one first; those of one turn by role and text.  A missing role
    or text counts as a space, rows without conv_id are a conversation of their own, other columns are left
    out.  Conversations of which nothing can be kept have no rows."""
    judged = judged_turns(turns)
    return apply_edits(judged, diagnose(judged)).where("place > 0").drop("audit")


def _digested(batches):
    """SHA-256 of each conversation's turns as they pass."""
    digest, conversation, done = None, None, []
    for batch in batches:
        for conv_id, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 0:
                done += [(conversation, digest.hexdigest())] if digest else []
                digest, conversation = hashlib.sha256(), conv_id
            else:
                digest.update((("\n" if place > 1 else "") + f"{role}:{text}").encode())
        kind = batch.schema.field("conv_id").type
        yield _digests(done, kind)
        done = []
    if digest:
        yield _digests([(conversation, digest.hexdigest())], kind)


def _digests(rows, kind) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                      ["digest_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its gaps in turn numbers, its faults, the cost and letters of the cheapest
    edits (K keep, R give another role, D delete, I insert) and the digest of the repaired turns.
    ``conversations`` may list more ids, which are reported as empty."""
    judged = judged_turns(turns)
    diagnosed = diagnose(judged, conversations)
    digests = apply_edits(judged, diagnosed).mapInArrow(_digested, f"digest_id {turns_type(turns)}, repaired_sha256 string")
    return diagnosed.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id"))).drop("digest_id")
