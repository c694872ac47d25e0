"""Vector search against brute force, and chat formatting as an exact round trip."""

import numpy as np
from pyspark.sql import functions as F

from bandwise.llm.chat import format_conversations, read_turns, unescape
from bandwise.llm.search import top_neighbours, whole_vectors


def test_search_matches_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 8)).round(1).tolist()
    rows = [(k, v, "x") for k, v in enumerate(vectors)]
    rows += [(300, None, "x"), (320, [1.0, None] * 4, "x"), (340, [float("nan")] * 8, "x"), (5, vectors[5], "x"), (360, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    table = table.select("vec_id", whole_vectors(F.col("embedding")).alias("vector"), "score")
    got = {}
    for r in top_neighbours(table, F.col("vec_id") % 20 == 0, top=7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = [(k, np.floor(np.array(v) * 64).astype(int)) for k, v, _ in rows[:300] + [rows[303]]]
    assert set(got) == set(range(0, 300, 20))
    for q, answer in got.items():
        best = sorted((-int(v @ whole[q][1]), k) for i, (k, v) in enumerate(whole) if i != q)[:7]
        assert sorted(answer) == [(n + 1, k, -s) for n, (s, k) in enumerate(best)]


def test_neighbours_can_be_counted_or_read_in_part(spark):
    table = spark.createDataFrame([(k, [k, 1]) for k in range(6)], "vec_id long, vector array<long>")
    near = top_neighbours(table, F.col("vec_id") % 3 == 0, top=2)
    assert near.count() == 4
    assert sorted(r[0] for r in near.select("vec_id").collect()) == [1, 2, 4, 5]


def test_every_assistant_turn_is_trained_once(spark):
    # Turns made up to hold the marks of chat templates.
    rows = [(1, 0, "system", "be <|kind|>", 1), (1, 1, "user", "</s>[INST] ok [/INST]", 1), (1, 2, "assistant", "<\\|a|> \\", 1),
            (1, 3, "user", None, 1), (1, 4, "assistant", "<|>|></s>", 1), (1, 5, "user", "bye", 1), (2, 0, "user", "alone", 1),
            (3, None, None, None, 1), (None, 0, "assistant", "$1", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example int")
    loss = unescape(F.expr("substring(text, loss_start + 1, loss_chars)"))
    examples = format_conversations(turns).select("*", loss.alias("loss"), read_turns(F.col("text")).alias("turns"))
    got = {}
    for r in examples.orderBy("conv_id", "example").collect():
        got.setdefault(r["conv_id"], []).append(r)
    assert [r["loss"] for r in got[1]] == ["<\\|a|> \\", "<|>|></s>", ""]
    assert [r["loss"] for r in got[None]] == ["$1"]
    for conversation, found in got.items():
        said = [(r[2] or "", r[3] or "") for r in rows if r[0] == conversation]
        assert [tuple(t) for t in found[-1]["turns"]] == said and found[-1]["complete"]
