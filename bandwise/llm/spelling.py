"""Groups spelling variants: words of a corpus that differ by one letter.

The vocabulary is an automaton that accepts its words.  Composed with a transducer that makes
one edit, and with itself again, it accepts the pairs of words that are one edit apart.  Of two such
words one half is the same, so the composition is cut at its initial states: words that share a
half, and with it the state behind it, are composed on their own.  Each such part has a minimal
automaton, and no two words are compared that it doesn't lead to.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwise.llm.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 5, 3
# A form must be this many times as common as the variant.
FORM_FACTOR = 2


class State:
    """A state of an acceptor: whether a word ends here, and where each letter leads."""

    __slots__ = ("ends", "next", "edits")

    def __init__(self):
        self.ends, self.next, self.edits = False, {}, None


def minimal_acceptor(words: list[str]) -> State:
    """The smallest acyclic automaton for sorted distinct ``words``, built word by word: what
    the next word no longer shares is final and replaced by an equal state met before."""
    root, known = State(), {}
    path = [("", root)]

    def settle(depth: int):
        while len(path) > depth:
            letter, state = path.pop()
            key = (state.ends, *((c, id(s)) for c, s in state.next.items()))
            path[-1][1].next[letter] = known.setdefault(key, state)

    last = ""
    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        settle(shared + 1)
        for letter in word[shared:]:
            path.append((letter, State()))
        path[-1][1].ends = True
        last = word
    settle(1)
    return root


def common_endings(a: State, b: State, without: str = "") -> Iterator[str]:
    """What leads from both states to the end of a word, unless it starts with ``without``."""
    todo = [(a, b, "")]
    while todo:
        a, b, read = todo.pop()
        if a.ends and b.ends:
            yield read
        few, many = (a.next, b.next) if len(a.next) <= len(b.next) else (b.next, a.next)
        todo += [(few[c], many[c], read + c) for c in few if c in many and (read or c != without)]


def edits_at(state: State) -> list[tuple[str, str]]:
    """Pairs of endings from ``state`` whose first letters are the one edit; kept with the
    state, which many words may pass."""
    if state.edits is None:
        arcs = list(state.next.items())
        state.edits = [(c + rest, d + rest) for k, (c, a) in enumerate(arcs) for d, b in arcs[k + 1:]
                       for rest in common_endings(a, b)]
        # A letter more in a run of equal ones is taken to be the last of them.
        state.edits += [(c + rest, rest) for c, a in arcs for rest in common_endings(a, state, c)]
    return state.edits


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Every pair of the sorted distinct ``words`` that one letter inserted, deleted or replaced
    tells apart, once."""
    todo = [("", minimal_acceptor(words))]
    while todo:
        read, state = todo.pop()
        yield from ((read + a, read + b) for a, b in edits_at(state))
        todo += [(read + c, s) for c, s in state.next.items()]


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` over all whole texts: runs of letters, A-Z in lower case, of at
    least ``MIN_LETTERS`` letters that occur ``MIN_COUNT`` times or more."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (docs.select(runs).where(F.char_length("run") >= MIN_LETTERS).groupBy(word.alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) that are one edit apart, once each: a, n_a, b, n_b.

    With ``size`` letters in the shorter word, the first half of it or the rest is in both.
    A word may be the shorter or the longer one, so it goes to four parts."""
    size = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("size")
    half = (F.col("size") / 2).cast("int")
    sides = words.select("word", "n", size).withColumn("ahead", F.explode(F.array(F.lit(True), F.lit(False))))
    rest = F.col("size") - half
    key = F.when(F.col("ahead"), F.substring("word", F.lit(1), half)).otherwise(F.substring("word", -rest, rest))
    parts = sides.withColumn("half", key)
    order = ["ahead", "size", "half"]

    def pairs(batches):
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in [*order, "word", "n"])))
        found = []
        for (ahead, size, half), group in groupby(rows, key=lambda r: r[:3]):
            counts = {r[3]: r[4] for r in group}
            if len(counts) > 1:
                cut = size // 2
                own = lambda w: w[cut:] if ahead else w[:len(w) - len(half)]
                whole = (lambda w: half + w) if ahead else (lambda w: w + half)
                for a, b in one_edit_pairs(sorted(map(own, counts))):
                    a, b = whole(a), whole(b)
                    # Others are found where the shorter word's size is right, or by their first half.
                    if min(len(a), len(b)) == size and (ahead or a[:cut] != b[:cut]):
                        found.append((a, counts[a], b, counts[b]))
            if len(found) >= 10_000:
                yield as_batch(found)
                found = []
        yield as_batch(found)

    def as_batch(found):
        columns = zip(*found) if found else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64()] * 2)],
                                          ["a", "n_a", "b", "n_b"])

    return parts.repartition(*order).sortWithinPartitions(*order, "word").mapInArrow(
        pairs, "a string, n_a long, b string, n_b long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to by its ``root``, then that one's, and so on.  Each
    round doubles the steps taken; a form is at least twice as common, so there are few."""
    while True:
        forms = stored(forms, "forms")
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = forms.join(further, "root", "left")
        if moved.where("next IS NOT NULL").isEmpty():
            return forms
        forms = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` with its number, how many words are one edit away, and its form:
    the most common of those (ties: the first by code points), if that is ``FORM_FACTOR`` times
    as common.  ``root`` is where forms lead in the end, the word itself without one.

    Null and empty texts have no words, repeated rows count again, other columns are left out,
    and an empty table gives no rows."""
    words = stored(vocabulary(docs), "vocabulary")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("n_other")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("n_other")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n_other"), "other")).alias("best"))
    best_n = -F.col("best.col1")
    is_form = best_n >= FORM_FACTOR * F.col("n")
    rows = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, best_n).alias("form_n")), "forms-of-words")
    roots = follow_forms(rows.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
