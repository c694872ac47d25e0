"""The document operators against plain Python on small tables."""

import hashlib
import math
import re
import subprocess
import sys
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bandwise.llm import bpe, language_model, licenses, near_duplicates, packing, passages, quality, token_counts, words
from bandwise.llm.words import word_hashes, word_spans
from tests.llm.rows import SCHEMA, documents, sentence_words, words_of


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(bpe.tokenizer_json())


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    definition = bpe.tokenizer_json()
    for result in (quality.judge_documents(none), quality.keep_good_documents(none), licenses.scan_licenses(none),
                   near_duplicates.link_documents(none), near_duplicates.keep_first_documents(none),
                   passages.repeated_passages(none), passages.remove_repeated_passages(none),
                   packing.pack_documents(none, definition), language_model.score_documents(none),
                   bpe.encode_documents(none, definition), token_counts.build_trees(none, definition)):
        assert result.count() == 0


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for k, text in texts.items():
        words = words_of(text)
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    smallest = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    rows = near_duplicates.link_documents(docs).collect()
    assert len(rows) == docs.count()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows} == {
        (k, len(s), smallest[k]) for k, s in sets.items()}
    kept = near_duplicates.keep_first_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(k for k in sets if smallest[k] == k)


def near_copies(base, n):
    """``n`` texts that differ from ``base`` in one word each."""
    return [" ".join([*base[:k], f"changed{k}", *base[k + 1:]]) for k in range(10, 10 + n)]


def test_one_near_copy_stays_whatever_the_ids(spark):
    a, b, c, d = near_copies(sentence_words(60, 300), 4)
    other = near_copies(sentence_words(61, 300), 2)
    rows = [(5, a, "x", None), (5, b, "y", None), (None, c, None, None), (None, d, None, None), (None, other[0], None, None),
            (None, other[1], None, None), (7, "", None, "z"), (7, "", None, "z"), (7, "", "z", None)]
    got = near_duplicates.keep_first_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = [tuple(r) for r in got]
    assert sorted(map(str, kept)) == sorted(map(str, [r for r in rows[:2] if r in kept] + [
        r for r in rows[4:6] if r in kept] + [rows[6], rows[8]]))
    assert len(kept) == 4


def test_pairs_between_groups_of_a_band_grow_with_the_band(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 50)
    groups = {k: 1 if k < 290 else 2 if k < 296 else k for k in range(300)}
    placed = spark.createDataFrame([(9, k, root, k % 7) for k, root in groups.items()] + [(8, k, 1, 0) for k in range(290)],
                                   "band long, set_id long, root long, mark long")
    got = [tuple(sorted((r.a, r.b))) for r in near_duplicates.cross_group_pairs(placed).collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b) for a in groups for b in groups if a < b and groups[a] != groups[b]}


def test_chains_of_links_become_one_group(spark):
    from bandwise.llm.graph import components
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 200)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(1, 41)} | {(200, 100)}


def test_repeated_passages_are_found_and_cut(docs, texts):
    found = {(r["doc_id"], r["source_doc_id"]): r for r in passages.repeated_passages(docs).collect()}
    assert {(2, 1), (3, 1), (5, 4), (14, 4)} == set(found)
    row = found[5, 4]
    assert (row["first_word"], row["end_word"], row["matched_words"]) == (30, 100, 70)
    cut = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(docs).collect()}
    assert words_of(cut[5]) == words_of(texts[5])[:30] + words_of(texts[5])[100:]
    assert cut[4] == texts[4] and 14 not in cut and 6 in cut


def test_passages_are_cut_once_per_text(docs):
    plan = passages.remove_repeated_passages(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_text_between_shared_passages_stays(spark):
    header, footer, short = (sentence_words(k, n) for k, n in ((20, 60), (21, 60), (22, 7)))
    bodies = {k: sentence_words(22 + k, 100) for k in (1, 2)}
    rows = [(k, " ".join([*header, *bodies[k], *footer]), None, None) for k in bodies]
    rows.append((3, " ".join([*header, *short, *footer]), None, None))
    got = {r["doc_id"]: words_of(r["text"]) for r in passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: words_of(rows[0][1]), 2: words_of(" ".join(bodies[2])), 3: words_of(" ".join(short))}


def test_passages_are_found_though_earlier_documents_hold_parts(spark):
    own = lambda k: sentence_words(40 + k, 40)
    passage = sentence_words(30, 98)
    parts = {1: passage[:49], 2: passage[49:], 3: passage, 4: passage}
    rows = [(k, " ".join([*own(k), f"from{k}", *part, f"to{k}", *own(k + 10)]), None, None) for k, part in parts.items()]
    found = passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["doc_id"], r["source_doc_id"], r["first_word"], r["end_word"]) for r in found] == [(4, 3, 41, 139)]


def test_edited_passages_are_found(spark):
    rows = []
    for k in range(20):
        passage = [f"{w}{i}" for i, w in enumerate(sentence_words(100 + k, 60))]
        edited = [f"new{i}" if i % 12 == 6 else w for i, w in enumerate(passage)]
        rows += [(2 * k + i, " ".join([*sentence_words(200 + 2 * k + i, 80), f"from{i}", *words]), None, None) for i, words in enumerate((passage, edited))]
    found = passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["source_doc_id"], r["matched_words"]) for r in found} == {(2 * k + 1, 2 * k, 55) for k in range(20)}


def test_only_chains_without_a_passage_are_left_out():
    draw = np.random.default_rng(8)
    rows = {n: [] for n in ("ours", "theirs", "at", "source_at", "our_start", "their_start")}
    expected = []
    for k in range(400):
        a, b = draw.integers(0, 999, (2, 90)).astype("<u2")
        i, j, n = draw.integers(0, 30, 3)
        b[j:j + 20 + n] = a[i:i + 20 + n]
        at, source_at = np.array([i, i + 9]), np.array([j, j + 9 + (k % 5 == 0)])
        for name, value in zip(rows, (a.tobytes(), b.tobytes(), at + 7, source_at + 3, 7, 3)):
            rows[name].append(value)
        expected.append(bool(passages.align_chain(a, b, at, source_at, 40)))
    lists = pa.list_(pa.int64())
    batch = pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), (
        pa.binary(), pa.binary(), lists, lists, pa.int64(), pa.int64()))], list(rows))
    for start, size in ((0, 400), (37, 200)):
        kept = passages.may_hold_passage(batch.slice(start, size), 40).tolist()
        found = expected[start:start + size]
        assert all(k or not e for k, e in zip(kept, found)) and 0 < sum(found) <= sum(kept) < 0.8 * size


@pytest.mark.parametrize("partitions", [1, 7])
def test_seeds_match_their_first_and_previous_document(spark, partitions):
    rows = sorted({(s, d, 10 * d, a) for s, d, a in zip(*np.random.default_rng(5).integers(0, (3, 40, 4), (300, 3)).T.tolist())})
    expected = set()
    for s, d, key, a in rows:
        earlier = [r[1:] for r in rows if r[0] == s and r[1] < d]
        expected |= {((d, key, a), e) for e in earlier[:1] + earlier[-1:]}
    seeds = spark.createDataFrame(rows, "seed long, doc_id long, doc_key long, at int")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = [(tuple(r["place"]), tuple(r["source"])) for r in passages.match_seeds(seeds).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert set(got) == expected


def test_quality_counts_match_plain_python(docs, texts):
    for row in quality.judge_documents(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]])
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        repeated = {j for p in places.values() if len(p) > 1 for i in p for j in (i, i + 1, i + 2)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert row["kept"] == (row["doc_id"] in (1, 3, 4, 5, 10, 14))
    assert {r["doc_id"] for r in quality.keep_good_documents(docs).collect()} == {1, 3, 4, 5, 10, 14}


def test_licenses(spark):
    rows = [(1, "Under the Apache License,\nVersion 2.0. MIT license", None, None), (2, "CC-BY-NC 4.0", None, None),
            (3, "GNU General\nPublic License", None, None), (4, None, None, None), (5, "Émit licensed", None, None)]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    places = {k: [(p["at"], p["label"]) for p in r["places"]] for k, r in got.items()}
    assert places == {1: [(2, "apache"), (7, "mit")], 2: [(0, "cc-by")], 3: [(0, "gpl")], 4: [], 5: []}
    assert [m["label"] for m in got[2]["matches"]] == ["cc-by-nc-4.0"]
    assert got[4]["n_words"] == 0


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: MIT", {"mit"}), ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ("SPDX-License-Identifier: ISC", {"isc"}), ("SPDX-License-Identifier: MIT OR Apache-2.0", {"mit", "apache-2.0"}),
    ("released under GPLv3", {"gpl-3"}), ("under MPL-2.0", {"mpl-2.0"}), ("a simple example", set()),
    ("Permission is hereby granted, free of charge, to any person", {"mit"}),
    ("Redistribution and use in source\nand binary forms", {"bsd"}),
    ("x " * 22 + "GNU Lesser General Public\nLicense, version 2.1", {"lgpl-2.1"})])
def test_license_names_and_sentences(spark, text, labels):
    got = licenses.scan_licenses(spark.createDataFrame([(1, text, None, None)], SCHEMA)).first()
    assert {m["label"] for m in got["matches"]} == labels


def test_encoding_matches_the_tokenizer_and_decodes(docs, texts, tokenizer):
    encoded = bpe.encode_documents(docs, bpe.tokenizer_json())
    for row in encoded.collect():
        assert row["ids"] == tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
    assert all(r["text"] == texts[r["doc_id"]] for r in bpe.decode_documents(encoded, bpe.tokenizer_json()).collect())


def test_packing_holds_every_id_once(docs, texts, tokenizer):
    rows = packing.pack_documents(docs, bpe.tokenizer_json()).collect()
    pieces, sequences = defaultdict(set), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].add((r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4")
        assert sum(n for _, n, _ in pieces[k]) == len(ids)
        assert all(zlib.crc32(ids[a:a + n].tobytes()) == crc for a, n, crc in pieces[k])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SIZE


def test_packing_plan_needs_no_python_workers(docs):
    plan = packing.pack_documents(docs, bpe.tokenizer_json())._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_patterns_leave_little_padding():
    draw = np.random.default_rng(5)
    histogram = dict(Counter(draw.integers(1, 1024, 3000).tolist()))
    slots = packing.plan_slots(histogram)
    used = Counter()
    for length, low, high, _, _ in slots:
        used[length] += high - low
    sequences = max(first + high - low for _, low, high, first, _ in slots)
    assert used == Counter(histogram)
    assert 1024 * sequences <= 1.02 * sum(k * n for k, n in histogram.items())


def test_patterns_are_found_in_a_process_that_has_forked():
    program = ("import subprocess\nfrom bandwise.llm.packing import plan_slots\n"
               "subprocess.run(['true'], preexec_fn=int)\n"
               "print(all(plan_slots({k: 3 for k in range(1, n)}) for n in (60, 120, 180, 240)))")
    done = subprocess.run([sys.executable, "-c", program], cwd=Path(packing.__file__).parents[2],
                          capture_output=True, text=True, timeout=60)
    assert done.stdout == "True\n", done.stderr


def test_edits_keep_token_counts_exact(monkeypatch, tokenizer):
    import random
    draw = random.Random(7)
    monkeypatch.setattr(token_counts, "LEAF_FRAGMENTS", 2)
    worker = bpe.encoder(bpe.tokenizer_json())
    parts = ["<|endof", "text|>", "a", "'s", "'", "\n", " ", "  ", "é", " the", "ll", "re", "!", "1", "中", "😀", "<|endoftext|>"]
    make = lambda n: "".join(draw.choice(parts) for _ in range(n))
    for _ in range(300):
        text = make(draw.randint(0, 40))
        tree = token_counts.TokenTree(worker, text)
        for _ in range(4):
            a = draw.randint(0, len(text))
            b, new = min(len(text), a + draw.randint(0, 9)), make(draw.randint(0, 3))
            text = text[:a] + new + text[b:]
            tree.replace(a, b, new)
            assert (tree.text, tree.chars[1]) == (text, len(text))
            assert tree.tokens[1] == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_large_insertions_leave_small_stretches(tokenizer):
    tree = token_counts.TokenTree(bpe.encoder(bpe.tokenizer_json()), "start <|endoftext|> end")
    assert tree.tokens[1] == 4 - 1 + len(tokenizer.encode(" end", add_special_tokens=False).ids)
    tree.replace(6, 6, "many more words, " * 9000)
    before = tree.encoded_chars
    tree.replace(80_000, 80_001, "x")
    assert tree.encoded_chars - before < 2000
    assert tree.tokens[1] == len(tokenizer.encode(tree.text, add_special_tokens=False).ids)


def test_underscores_separate_the_words_of_a_notice(spark):
    rows = spark.createDataFrame([(1, "released under cc_by for all"), (2, "as CC_BY"), (3, "accc by"), (4, "under mpl_2_0")], "doc_id long, text string")
    found = {r["doc_id"]: (len(r["places"]), len(r["matches"])) for r in licenses.scan_licenses(rows).collect()}
    assert found[1][0] == found[2][0] == 1 and found[3] == (0, 0) and found[4][1] == 1


def test_a_chain_of_one_distance_is_compared_once():
    class Counted(np.ndarray):
        comparisons = 0

        def __eq__(self, other):
            Counted.comparisons += 1
            return np.asarray(self) == np.asarray(other)
    source = np.arange(300, dtype=np.uint16)
    text = np.concatenate([np.full(7, 999, np.uint16), source])
    text[[60, 61, 130]] = 999
    source_at = np.arange(20, 200, 10)
    places, others = passages.equal_words(text.view(Counted), source, source_at + 7, source_at)
    assert others.tolist() == [k for k in range(300) if k not in (53, 54, 123)]
    assert (places == others + 7).all() and Counted.comparisons == 1


def test_words_of_a_slice_need_memory_for_that_slice_only():
    texts = pa.array(["some words é"] * 400_000)
    tracemalloc.start()
    try:
        hashes, spelling, _ = language_model.document_words(texts[1000:1010])
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(hashes) == 40 and spelling[:4].tolist() == [0, 0, 8, 0]
    assert most < 2_000_000


def test_likelihood_base_is_exact_and_held_out_text_gains(spark, docs, texts):
    rows = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    tokens = {k: [*words_of(t), None] for k, t in texts.items()}
    out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    counts = Counter()
    for r in docs.collect():
        if not out[r["doc_id"]]:
            counts.update(tokens[r["doc_id"]])
    total = sum(counts.values())
    for k, r in rows.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[k])
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (out[k], len(tokens[k]), total)
        assert r["n_known"] == sum(w in counts for w in tokens[k])
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0
    # Two made-up languages: only a model that remembers can tell which one a text is in.
    import random
    draw = random.Random(3)
    rows = [(k, " ".join(f"{'ab'[k % 2]}{draw.randint(0, 40)}" for _ in range(80)), None, None) for k in range(400)]
    scored = language_model.score_documents(spark.createDataFrame(rows, SCHEMA)).where("held_out").collect()
    assert sum(r["score"] for r in scored) > 0.95 * sum(r["base_score"] for r in scored)


def test_a_very_long_word_takes_little_memory():
    word = "ab" * (5 << 19) + "c"
    text = f"x {word} y\n{word.upper()} z"
    column = pa.array(["before", text, word, None, "x"])
    tracemalloc.start()
    hashes, bounds = word_hashes(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bounds.tolist() == [0, 1, 6, 7, 7, 8]
    assert hashes[2] == hashes[4] == hashes[6] and hashes[1] == hashes[7] and len(set(hashes.tolist())) == 5
    assert peak < 16 << 20


def test_long_words_hash_like_short_ones(monkeypatch):
    text = pa.array(["one twenty-three a " * 5, "four", "five  six"])
    expected = [x.tolist() for x in word_spans(text)]
    monkeypatch.setattr(words, "BLOCK", 4)
    assert [x.tolist() for x in word_spans(text)] == expected


def test_scripts_without_word_spaces_are_not_junk(spark):
    lines = "\n".join("\u4eca\u5929\u5929\u6c14" * 20 + chr(0x4e00 + k) + "\u3002" for k in range(60))
    junk = "\n".join(f"{'q' * 80}{k}" for k in range(60))
    rows = spark.createDataFrame([(1, lines, None, None), (2, junk, None, None)], SCHEMA)
    assert [r["doc_id"] for r in quality.keep_good_documents(rows).collect()] == [1]


def test_cascade_keeps_what_the_full_verdict_keeps(docs):
    judged = {r["doc_id"] for r in quality.judge_documents(docs).where("kept").collect()}
    assert {r["doc_id"] for r in quality.keep_good_documents(docs).collect()} == judged != set()
