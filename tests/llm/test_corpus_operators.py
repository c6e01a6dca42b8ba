"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sendwave.llm import (
    context_tree,
    extraction,
    near_duplicates,
    packing,
    quality_rules,
    repeated_spans,
    separators,
    token_automaton,
    toxicity,
    unigrams,
    vector_search,
)
from sendwave.llm.labelled_pages import labelled_pages
from sendwave.llm.queries import tokenizer_json

ODD_TEXTS = [None, "", " \n\t", "One", "it's  we'll\n\n <|endoftext|> é 日本 123", "word " * 5000, "same text here", "same text here"]


def vocabulary(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]


def near_copies(seed=3):
    """Texts of 1 to 80 words, many of them another one with a few words changed."""
    rng = random.Random(seed)
    words, rows = vocabulary(rng, 400), []
    for i in range(300):
        if rows and rng.random() < 0.6:
            text = rng.choice(rows)[1].split()
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = rng.choice(words)
        else:
            text = rng.choices(words, k=rng.randint(1, 80))
        rows.append((i, " ".join(text)))
    return rows


def linked_groups(rows, width, percent):
    sets, root = {}, {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width, 0) + 1)} if w else set()
        root[i] = i

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, width, percent):
    rows = near_copies() + [(900, None), (901, ""), (902, "X y"), (903, "x  Y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash"))
    found = near_duplicates.near_duplicates(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_groups(rows, width, percent)


def test_a_large_group_of_near_copies_is_joined_through_its_centres(spark, monkeypatch):
    rng = random.Random(12)
    words = vocabulary(rng, 500)
    first, rows = rng.choices(words, k=60), []
    for i in range(150):
        copy = list(first)
        for at in rng.sample(range(60), rng.randint(0, 3)):
            copy[at] = rng.choice(words)
        rows.append((i, " ".join(copy)))
    left = []
    all_pairs = near_duplicates._all_pairs
    monkeypatch.setattr(near_duplicates, "_all_pairs", lambda *given: left.append(all_pairs(*given)) or left[-1])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_groups(rows, 3, 80)
    assert sum(pairs.count() for pairs in left) < len(rows)


def test_a_node_meets_a_bounded_number_of_centres_however_many_words_it_shares(spark):
    rng = random.Random(5)
    rows = [(node, key, node) for key in range(200) for node in rng.sample(range(100), 20)]
    words = spark.createDataFrame(rows, "node long, key long, root long")
    nodes = spark.range(100).select(F.col("id").alias("node"), F.lit(50).alias("n"), F.array_repeat(F.lit(0).cast("long"), near_duplicates.SIFT_LONGS).alias("sift"))
    pairs = near_duplicates._pairs_with_centres(words, nodes, 80).collect()
    assert {node for pair in pairs for node in pair} == set(range(100))
    assert len(pairs) <= near_duplicates.CENTRES * 100


def test_sketch_words_take_few_bytes_in_the_shuffle_and_shared_ones_are_found():
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 1 << 64, 20_000, dtype=np.uint64)
    keys[10_000:10_500] = keys[:500]
    nodes = np.repeat(rng.integers(0, 1 << 64, 200, dtype=np.uint64), 100)
    blocks = near_duplicates.pack_words(keys, nodes, np.full(len(keys), 3 << 32 | 5))
    assert blocks.column("words").nbytes < 12 * len(keys) + 4 * blocks.num_rows + 8
    found = pa.Table.from_batches(near_duplicates._shared_words(iter([blocks.slice(0, 700), blocks.slice(700)]))).to_pydict()
    both = np.concatenate((np.arange(500), np.arange(10_000, 10_500)))
    assert set(zip(found["key"], found["short"], strict=True)) == {(int(keys[i]) >> 20, int(nodes[i]) >> 24) for i in both}
    assert set(found["often"]) == {2} and set(found["place"]) == {3 << 10 | 5}


def test_quality_measurements_equal_a_plain_count(spark):
    rng = random.Random(5)
    words = ["a#", "Bé", "c", "d|", "e"]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(0, 6))) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    rows = list(enumerate([*texts, *ODD_TEXTS]))
    found = {r.doc_id: r for r in quality_rules.ledger(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        text = text or ""
        w = text.split()
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        often = Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(5)}
        lines = Counter(x for x in text.split("\n") if x.split())
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (sum(lines.values()) - len(lines), len(covered))


def test_ablation_counts_what_each_rule_alone_rejects(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    found = {r.rule: (r.n_failed, r.n_alone) for r in quality_rules.ablations(rows, "base").collect()}
    assert found == {"few_words": (3, 2), "repeated_windows": (1, 0)}


def test_repeated_passage_stays_in_the_first_document_only(spark):
    passage = "Alpha one two three four five six. Beta one two three four five six seven. Gamma one two three four five six."
    rows = [(2, f"Own start. {passage} Own end."), (1, f"{passage}\nElse."), (3, "Clean text. Nothing shared."), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("places", F.lit(1))
    found = {r.doc_id: r.text for r in repeated_spans.remove_repeated_spans(docs).collect()}
    assert found == {1: rows[1][1], 2: "Own start. Own end.", 3: rows[2][1], 4: None, 5: ""}


def test_repeated_passage_without_punctuation_is_cut_wherever_it_begins(spark):
    rng = random.Random(11)
    passage = " ".join(vocabulary(rng, 120))
    rows = [(0, passage)] + [(i, " ".join([*vocabulary(rng, i), passage, *vocabulary(rng, 5)])) for i in range(1, 17)]
    found = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {r.doc_id: len(r.text.split()) for r in found}
    assert left.pop(0) == 120
    assert all(i + 5 <= n <= i + 5 + 2 * repeated_spans.LONGEST for i, n in left.items())


def test_places_of_spans_are_shuffled_once(spark):
    rows = [(1, None, 5), (1, 2, 0), (1, None, 5), (1, None, 6), (2, 3, 1), (3, 4, 1), (3, 4, 1), (None, 9, 9)]
    later = repeated_spans.later_places(spark.createDataFrame(rows, "span long, doc_id long, place long"))
    assert sorted(tuple(r) for r in later.select("span", "place", "doc_id").collect()) == [(1, 0, 2), (1, 6, None)]
    assert later._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1


def test_automaton_gives_the_ids_of_the_tokenizers_library(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices(" '\n\tab1!réstvml d日", k=rng.randint(0, 60))) for _ in range(500)]
    held = tokenizer_json()
    plain = Tokenizer.from_str(held)
    rows = token_automaton.encode_and_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), held)
    for r in rows.collect():
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_packing_places_every_token_once_without_gaps(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + [" ".join(vocabulary(rng, rng.randint(1, 60))) for _ in range(200)]
    held = tokenizer_json()
    plain = Tokenizer.from_str(held)
    found = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), held, capacity=256).toPandas()
    sizes = {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert found.groupby("doc_id").length.sum().to_dict() == sizes
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.offset == found.groupby("sequence_id").length.cumsum() - found.length).all()
    assert found.groupby("sequence_id").length.sum().max() <= 256
    assert found.sequence_id.nunique() <= -(-sum(sizes.values()) // 256) + 1


def test_nearest_vectors_equal_a_full_sort(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (90, 6)) / 64.0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [float("nan")] * 6), (202, [1.0, None])]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=7).collect()
    whole = np.floor(vectors * 64).astype(int)
    want = []
    for q in range(0, 90, 20):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_context_tree_gives_a_distribution_for_every_context():
    rng = np.random.default_rng(5)
    spelled = pa.array([b" " + bytes(rng.choice(list(b"abc"), rng.integers(1, 9))) + b" " for _ in range(300)], pa.binary())
    code, _ = context_tree.codes(spelled)
    contexts = np.unique(code >> 8)
    every = (contexts[:, None] << 8 | np.arange(256)).ravel()
    n = np.bincount(np.searchsorted(every, code), minlength=len(every))
    n[rng.random(len(n)) < 0.3] = 0  # contexts and bytes that were not learned
    root = np.stack((np.zeros((256, 256)), np.ones((256, 256)), np.full((256, 256), 0.5)))
    chances = 10 ** context_tree.code_scores(every, n, root)
    assert np.allclose(chances.reshape(-1, 256).sum(axis=1), 1)


def test_context_tree_scores_learned_texts_higher(spark):
    rng = random.Random(8)
    words = vocabulary(rng, 50)
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(120)]
    strange = "".join(rng.choices("qrstuvwxyz", k=len(texts[0])))
    rows = [*enumerate(texts), (200, strange), (201, None), (202, ""), (203, texts[0]), (203, texts[0]), *((300 + i, t) for i, t in enumerate(ODD_TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("kept apart"))
    found = context_tree.score(docs, F.col("doc_id") < 100).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == len(rows) and all(r.score < 0 for r in found)
    assert scores[201] == pytest.approx(scores[202]) and scores[0] == pytest.approx(scores[203])
    held_out = [scores[i] / len(texts[i]) for i in range(100, 120)]
    assert min(held_out) > -0.6 > scores[200] / len(strange)


def test_context_counts_travel_in_small_blocks():
    rng = random.Random(10)
    words = vocabulary(rng, 2000)
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(200)]
    given = [pa.RecordBatch.from_pydict({"text": texts[k::2], "learned": [k == 0] * 100}) for k in (0, 1)]
    parts = [pa.Table.from_batches(context_tree._count_codes(iter([batch]))) for batch in given]
    blocks = pa.concat_tables(parts).sort_by("subtree").combine_chunks()
    assert sum(map(len, blocks["block"].to_pylist())) < 8 * sum(blocks["size"].to_pylist())
    merged = np.concatenate(list(context_tree._whole_subtrees(context_tree._merge_counts(iter(blocks.to_batches())))), axis=1)
    expected = [Counter(context_tree.codes(pa.array([b"\xff" + t.encode() + b"\xff" for t in texts[k::2]], pa.binary()))[0].tolist()) for k in (0, 1)]
    assert {c: (u, n) for c, u, n in merged.T.tolist()} == {c: (u, expected[0][c]) for c, u in (expected[0] + expected[1]).items()}


def test_counting_contexts_copies_only_a_part_of_the_held_codes_at_a_time():
    rng = np.random.default_rng(11)
    texts = [rng.integers(97, 123, 500_000, dtype=np.uint8).tobytes().decode() for _ in range(9)]
    batches = [pa.RecordBatch.from_pydict({"text": [text], "learned": [True]}) for text in texts]
    tracemalloc.start()
    try:
        sizes = [sum(blocks.column("size").to_pylist()) for blocks in context_tree._count_codes(iter(batches))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sizes) > context_tree.HELD_CODES
    assert peak < 64 * context_tree.HELD_CODES


def test_looking_up_other_codes_sorts_and_packs_them_in_parts():
    rng = np.random.default_rng(12)
    codes = [rng.integers(-(1 << 62), 1 << 62, 100_000) for _ in range(41)]
    rest = [pa.compress(c.tobytes(), codec="zstd", asbytes=True) for c in codes]
    texts = pa.RecordBatch.from_pydict({"row": list(range(41)), "size": [100_000] * 41, "rest": rest})
    tracemalloc.start()
    try:
        sizes = [sum(blocks.column("size").to_pylist()) for blocks in context_tree._other_codes(iter([texts]))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sizes) == 4_100_000
    assert peak < 48 * context_tree.HELD_CODES


def test_codes_are_found_in_the_table_of_frequent_ones():
    rng = np.random.default_rng(3)
    code = np.unique(rng.integers(-(1 << 62), 1 << 62, 300_000))
    for held in (code[::2], code[:0]):
        held = held[np.argsort(context_tree.slot_of(held))]
        first = np.searchsorted(context_tree.slot_of(held), np.arange((1 << context_tree.SLOT_BITS) + 1))
        at = context_tree.places_of(code, np.append(held, context_tree.NO_CODE), first)
        known = np.isin(code, held)
        assert (held[at[known]] == code[known]).all() and (at[~known] == len(held)).all()


def test_sums_of_rare_codes_travel_in_blocks_of_texts():
    code, texts, tasks = np.arange(5000) << 8, 3000, 20
    scored = context_tree.pack(np.zeros(5000, np.int64), [code, code, np.full(5000, -0.5)])
    used = context_tree.pack(np.zeros(texts, np.int64), [code[:texts], np.arange(texts)])
    given = [b.append_column("scored", pa.array([known])) for b, known in ((scored, True), (used, False))]
    sums = [block for _ in range(tasks) for block in context_tree._other_sums(iter(given))]
    assert sum(b.num_rows for b in sums) == tasks
    row, more = pa.Table.from_batches(context_tree._row_sums(iter(sums))).columns
    assert row.to_pylist() == list(range(texts)) and set(more.to_pylist()) == {-0.5 * tasks}


@pytest.mark.parametrize("pairs", [["red fox", "wet cod", "big ape"], ["日本", "中国", "韓流"]])
def test_context_tree_sees_what_came_before_a_word_or_character(spark, pairs):
    rng = random.Random(9)
    half = len(pairs[0]) // 2 + len(pairs[0]) % 2
    mixed = [a[:half] + b[half:] for a, b in zip(pairs, pairs[1:] + pairs[:1], strict=True)]
    rows = [(i, " ".join(rng.choices(pairs, k=30))) for i in range(50)] + [(100, " ".join(pairs)), (101, " ".join(mixed))]
    found = context_tree.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 50).collect()
    scores = {r.doc_id: r.score for r in found}
    assert scores[100] > scores[101] + 2


def test_unigram_scores_equal_a_plain_count(spark):
    texts = ["A b b", "c a", None, "b  B\nd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = Counter(w for t in texts[:2] for w in [*t.lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in unigrams.score(docs, unigrams.word_counts(docs.filter("doc_id < 2"))).collect():
        words = [*(texts[r.doc_id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))


def test_toxicity_is_learned_from_the_labels(spark):
    rng = random.Random(6)
    words = vocabulary(rng, 300)
    rows = [(i, " ".join(rng.choices(words, k=40) + ["blorgh"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    examples = toxicity.learn(docs, docs.select("doc_id", "toxic").filter("doc_id < 300"))
    for r in toxicity.score(docs, examples).collect():
        assert 0 <= r.toxicity <= 1 and (r.toxicity >= 0.5) == (r.toxic == 1)


def test_toxicity_knows_words_of_few_examples(spark):
    rng = random.Random(7)
    words, rare = vocabulary(rng, 300), ["zzyx", "qwrt"]
    rows = [(i, " ".join(rng.choices(words, k=40) + ["blorgh"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    rows += [(1000 + i, " ".join(rng.choices(words, k=8) + rare), 1) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    examples = toxicity.learn(docs, docs.select("doc_id", "toxic").filter("doc_id <> 1004"))
    found = {r.doc_id: r for r in toxicity.score(docs, examples).collect()}
    assert found[1004].toxicity >= 0.5 and set(found[1004].nearest_examples) < set(range(1000, 1004))
    assert all(len(r.nearest_examples) == 3 for r in found.values())


def test_main_text_on_held_out_layouts():
    field = extraction.train(labelled_pages())
    weights, moves = (field.weights[:, 1] - field.weights[:, 0]).tolist(), field.moves.tolist()
    wrong = total = 0
    for page, labels in labelled_pages(100, seed=99):
        found = extraction.decode(extraction.features(extraction.blocks(page)), weights, moves)
        wrong, total = wrong + sum(a != b for a, b in zip(found, labels, strict=True)), total + len(labels)
    assert wrong <= total * 0.01
    assert [extraction.main_text(p, weights, moves) for p in (None, "", "<p", "<article><p>A &amp; b<script>x<p>")] == ["", "", "", "A & b"]


@pytest.mark.parametrize("opening", ["<body>", "<p>", "<img src=x>", "<noscript><body>", ""])
def test_a_head_without_closing_tag_ends_where_the_body_begins(opening):
    page = f"<html><head><meta charset=utf-8><title>Name</title><noscript><img src=y>No</noscript>\n{opening}Some text.<p>More."
    assert [b.text for b in extraction.blocks(page)] == ["Some text.", "More."]


def test_document_lengths_run_on_over_blocks_and_files(spark, tmp_path):
    stream = [5, 6, 9, 9, 1, 2, 3, 4, 5, 9, 7, 7]
    for name, part in (("a", stream[:5]), ("b", stream[5:6]), ("c", stream[6:])):
        (tmp_path / name).write_bytes(np.array(part, "<u2").tobytes())
    found = separators.document_lengths(spark, os.fspath(tmp_path), end_id=9, block=2).orderBy("document").collect()
    assert [tuple(r) for r in found] == [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 5, True), (3, 10, 2, False)]


def test_token_files_may_be_larger_than_a_row(spark, tmp_path):
    (tmp_path / "a b%20c").write_bytes(np.array([1, 2, 9, 3, 4, 5, 9], "<u2").tobytes())
    (tmp_path / "empty").write_bytes(b"")
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "8")
    try:
        found = separators.document_lengths(spark, os.fspath(tmp_path), end_id=9, block=4).orderBy("document").collect()
    finally:
        spark.conf.unset(limit)
    assert [tuple(r) for r in found] == [(0, 0, 2, True), (1, 3, 3, True)]
