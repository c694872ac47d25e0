"""Text quality rules, applied as a short-circuit cascade.

Each rule rejects documents by one cheap sign of junk.  On a sample the cascade
measures how long every rule takes and how many documents it rejects, then runs
them in order of rejections per second, so most junk never meets the slower rules.
The order changes the time it takes, never the verdict.  All of it is DataFrame
functions; nothing is shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
SAMPLE_ROWS = 4000
# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a condition on the columns text, n_words and word_chars."""

    name: str
    rejects: Column


def _count(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern))


def default_rules() -> list[Rule]:
    """Signs of junk that running text of any language does not show.

    Two characters of a script without spaces between words stand for a word of their own.
    They are only counted in texts that would be rejected otherwise."""
    n_words = F.col("n_words")
    more_words = n_words + _count(UNSPACED) / 2

    def too_many(signs: Column, per_word: float) -> Column:
        return (signs > per_word * n_words) & (signs > per_word * more_words)

    return [
        Rule("symbols", too_many(_count(r"[#*$%&|<>]"), 1 / 10)),
        Rule("exclamations", too_many(_count("!!"), 1 / 10)),
        Rule("shouting", too_many(_count("[A-Z]{3,}"), 1 / 4)),
        Rule("numbers", too_many(_count("[0-9]+"), 1 / 2)),
        Rule("long words", too_many(F.col("word_chars"), 40)),
    ]


def order_rules(rows: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by share rejected per second, both measured on a sample.  The time that the
    same job takes without a rule is taken off, so that only the rule's own work counts."""
    sample = rows.select("text", "n_words", "word_chars").limit(sample_rows).cache()
    total = max(1, sample.count())

    def measured(condition: Column) -> tuple[int, float]:
        sample.where(condition).count()  # compiles the condition, so the next run times it
        start = time.perf_counter()
        return sample.where(condition).count(), time.perf_counter() - start

    idle = measured(F.col("n_words") < 0)[1]
    gain = {}
    for rule in rules:
        rejected, seconds = measured(rule.rejects)
        gain[rule.name] = rejected / total / max(seconds - idle, 1e-4)
    sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def cascade(rules: list[Rule]) -> Column:
    """Whether a row passes all rules; each is only tried if those before it passed."""
    passes = F.lit(True)
    for rule in reversed(rules):
        passes = F.when(rule.rejects, F.lit(False)).otherwise(passes)
    return passes


def word_columns(docs: DataFrame, keep: list[Column | str]) -> DataFrame:
    """``keep`` with the whole text (null: empty), its words, their number and their
    characters."""
    text = F.coalesce("text", F.lit(""))
    solid = text
    for space in " \t\n\x0b\x0c\r":
        solid = F.replace(solid, F.lit(space), F.lit(""))
    return (docs.select(*keep, text.alias("text"), F.char_length(solid).cast("long").alias("word_chars"),
                        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"))
            .withColumn("n_words", F.size("words").cast("long")))


def with_repeated_words(rows: DataFrame, needed: Column | None = None) -> DataFrame:
    """Adds ``n_repeat_words``: the words in windows of three that occur twice or more.  Rows
    that are not ``needed`` are spared the count and get 0.

    Each window is one number: its hash above, its position in the lowest ``bits``.
    Sorted, equal windows are neighbours; their positions then tell which words they
    cover.  Nothing compares every window with every other."""
    hashes = F.expr("transform(words, w -> xxhash64(w))")
    if needed is not None:
        hashes = F.when(needed, hashes).otherwise(F.expr("array(0L)"))

    def named(value: Column, then: Callable[[Column], Column]) -> Column:
        """``then(value)``, with ``value`` computed once however often it is used, also where
        Spark moves the whole expression into a filter."""
        return F.get(F.transform(F.array(value), then), F.lit(0))

    def count(hashes: Column, bits: Column) -> Column:
        low = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        high = lambda x: F.call_function("shiftright", x, bits)
        window = lambda h, i: F.call_function("shiftleft", F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), bits).bitwiseOR(i.cast("long"))
        windows = F.sort_array(F.slice(F.transform(hashes, window), F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))))
        again = lambda windows: F.sort_array(F.transform(F.filter(windows, lambda x, i: (
            high(x) == high(F.get(windows, i - 1))) | (high(x) == high(F.get(windows, i + 1)))), low))
        covered = lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.coalesce(F.least(F.lit(3).cast("long"), p - F.get(at, i - 1)), F.lit(3).cast("long"))),
            F.lit(0).cast("long"), lambda total, x: total + x)
        return named(windows, lambda w: named(again(w), covered))

    bits = F.length(F.bin(F.col("n_words")))
    return rows.withColumn("n_repeat_words", named(bits, lambda b: named(hashes, lambda h: count(h, b))))


def with_base_verdict(rows: DataFrame) -> DataFrame:
    """Adds ``base_failed``: too few words, or more than half of them repeated."""
    return rows.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                           | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def judge_documents(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Counts and verdict for every document.  A null or empty text has no words and
    fails; repeated rows each get a row; extra columns are left out; an empty table
    gives no rows."""
    rules = default_rules() if rules is None else rules
    rows = word_columns(docs, ["doc_id"])
    ordered = order_rules(rows, rules)
    lines = F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')")
    counted = with_repeated_words(
        rows.withColumn("lines", lines)
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines"))
    return with_base_verdict(counted).select(
        "doc_id", "n_words", "word_chars", _count(r"[#*$%&|<>]").cast("long").alias("n_symbols"), "n_dup_lines",
        "n_repeat_words", "base_failed", F.when(F.col("base_failed"), False).otherwise(cascade(ordered)).alias("kept"))


def keep_good_documents(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The documents that pass, with all their columns.  Repeated words, by far the costliest
    to count, are only counted in documents that pass all other rules."""
    rows = word_columns(docs, [F.struct(*(docs[c] for c in docs.columns)).alias("document")])
    ordered = order_rules(rows, default_rules() if rules is None else rules)
    rows = rows.withColumn("passes", (F.col("n_words") >= MIN_WORDS) & cascade(ordered))
    # A filter would count repeated words twice, for the verdict and below it.
    kept = F.explode(F.when(F.col("passes") & ~F.col("base_failed"), F.array("document")))
    return with_base_verdict(with_repeated_words(rows, F.col("passes"))).select(kept.alias("document")).select("document.*")


def run_text_quality(spark: SparkSession, path: str) -> DataFrame:
    """Which documents are fit for training, and the counts behind it."""
    return judge_documents(read_table(spark, path, "documents"))
