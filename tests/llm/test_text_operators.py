"""Operators on made-up texts against brute-force versions in plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from emberlake.llm.byte_bpe import ByteBpe, encode_documents, token_digests
from emberlake.llm.class_ngrams import score_texts
from emberlake.llm.components import connected_components
from emberlake.llm.hash_ring import shard_rows
from emberlake.llm.licence_scan import scan_licences
from emberlake.llm.near_duplicates import near_duplicates
from emberlake.llm.quality_classifier import score_quality
from emberlake.llm.quality_rules import apply_quality_rules, binomial_tail
from emberlake.llm.source_mixing import mix_sources, rotating_weights, source_targets, word_count
from emberlake.llm.substring_dedup import COVERS, remove_repeats
from emberlake.llm.vector_search import nearest_neighbours
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string"


#: A-Z to a-z and nothing else: other letters keep their case.
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, exact and near copies, shared passages, nulls and odd characters."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage = make(40)
    out = [None, "", "  \n ", "one", "one two", "One Two", "x" * 5000, "Released under the MIT License.\n" * 3]
    for k in range(60):
        body = make(rng.choice([5, 60, 200]))
        if k % 5 == 0:
            body[3:3] = passage
        out.append(" ".join(body))
        if k % 4 == 0:
            near = list(body)
            near[len(near) // 2] = "changed"
            out += [" ".join(near), " ".join(body), " ".join(body).upper()]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra column "size" clashes with names that operators add.
    rows = [(k, t, [None, "en", "fr"][k % 3], [None, "b", "a", "c"][k % 4], "own") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_decode_to_the_text(docs, texts, empty):
    found = by_id(token_digests(docs, rank_path()))
    with open(rank_path(), "rb") as f:
        bpe = ByteBpe(f.read())
    ids = {r["doc_id"]: r["token_ids"] for r in encode_documents(docs, rank_path()).collect()}
    for k, text in enumerate(texts):
        raw = (text or "").encode()
        assert found[k]["decoded_sha256"] == hashlib.sha256(raw).hexdigest()
        assert bpe.decode(ids[k]) == raw
        assert found[k]["n_tokens"] == len(ids[k])
        assert found[k]["ids_sha256"] == hashlib.sha256(np.array(ids[k], "<u4").tobytes()).hexdigest()
    assert token_digests(empty, rank_path()).count() == 0


def test_long_texts_encode_like_whole_ones(monkeypatch):
    with open(rank_path(), "rb") as f:
        bpe = ByteBpe(f.read())
    monkeypatch.setattr("emberlake.llm.byte_bpe.PIECE_CHARS", 16)
    rng = random.Random(3)
    parts = ["a", "bc", " ", "  ", "\n", "'", "'s", "1", "²", "é", "\x1c", "\x85", "　", "!", "中", "́"]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        assert [i for part in bpe.encode(text) for i in part] == bpe._texts.encode_ordinary(text)


def test_shards_are_equally_full_without_gaps(docs, texts, empty):
    rows = shard_rows(docs, 7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = Counter(r["shard"] for r in rows)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
    assert shard_rows(empty, 7).count() == 0


def test_language_model_base_counts_and_gain(docs, texts, empty):
    found = by_id(score_texts(docs, F.col("doc_id") % 5 != 1))
    tokens = [words((t or "").translate(LOWER)) + [None] for t in texts]
    count = Counter(w for k, t in enumerate(tokens) if k % 5 != 1 for w in t)
    total, distinct = sum(count.values()), len(count)
    for k, t in enumerate(tokens):
        base = sum(np.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t)
        r = found[k]
        assert (r["learned"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            k % 5 != 1, len(t), sum(count[w] > 0 for w in t), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert score_texts(empty, F.lit(True)).count() == 0


def test_word_classes_do_not_depend_on_partitions(spark):
    # Made-up texts over more words than the first classes are made from.
    rng = random.Random(6)
    rows = [(k, " ".join(f"{'ab'[i % 2]}{int(1500 * rng.random() ** 2)}" for i in range(100))) for k in range(200)]
    docs, scores = spark.createDataFrame(rows, "doc_id long, text string"), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in (2, 5):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            scores.append([r["score"] for r in score_texts(docs, F.lit(True)).orderBy("doc_id").collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_mix_meets_targets(spark, docs, empty):
    rows = [(k, "ab"[k % 10 == 0], 1 + k % 7) for k in range(5000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sources = source_targets(rotating_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    mixed = mix_sources(sized, sources).withColumn("taken", F.col("size") * F.col("copies"))
    total = sum(r[2] for r in rows)
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("goal"),
                                         F.first("source_size").alias("s"), F.max("copies").alias("most")).collect():
        assert abs(r["t"] - r["goal"]) <= 0.01 * total and r["most"] <= 3 and r["goal"] <= 3 * r["s"] + 1e-6
    words_of = lambda d: d.select("doc_id", "source", word_count("text").alias("size"))
    for table in (words_of(docs), words_of(empty)):
        sums = table.groupBy("source").agg(F.sum("size").alias("source_size"))
        assert mix_sources(table, source_targets(rotating_weights(sums))).count() == table.count()


@pytest.mark.parametrize("period", sorted(COVERS))
def test_covers_give_every_difference(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(range(period))


def test_repeated_passages_go(docs, texts, empty):
    found, seen = by_id(remove_repeats(docs, window=20)), set()
    for k, text in enumerate(texts):
        own = words(text)
        gone = [False] * len(own)
        for at in range(len(own) - 19):
            window = tuple(own[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        assert (found[k]["n_words"], found[k]["n_removed"]) == (len(own), sum(gone))
        assert found[k]["kept_text"] == " ".join(w for w, g in zip(own, gone) if not g)
    assert remove_repeats(empty).count() == 0


def test_quality_rules_count_and_keep(spark, docs, texts, empty):
    labels = spark.createDataFrame([(k, 1) for k in range(len(texts))], "doc_id long, quality int")
    found = by_id(apply_quality_rules(docs, labels))
    for k, text in enumerate(texts):
        own = words(text)
        windows = Counter(tuple(own[i : i + 3]) for i in range(len(own) - 2))
        repeated = {i + j for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = found[k]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(own) < 50 or 2 * len(repeated) > len(own))
        assert r["kept"] == (not r["base_failed"])  # too few labels to prove any cutoff
    assert apply_quality_rules(empty, labels).count() == 0


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(0, 50), (1, 300), (5, 1000), (30, 4000)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p"))
    for r in rows.collect():
        want = sum(comb(r["n"], i) * 0.01**i * 0.99 ** (r["n"] - i) for i in range(r["k"] + 1))
        assert r["p"] == pytest.approx(want if r["k"] < r["n"] * 0.01 else 1.0, rel=1e-9)


def test_licence_notices_are_found(docs, empty):
    found = by_id(scan_licences(docs))
    assert (found[7]["n_base"], found[7]["first_word"], found[7]["last_word"], found[7]["labels"]) == (3, 3, 13, "mit")
    assert all(r["labels"] == "" and r["score"] == 0 for k, r in found.items() if k != 7)
    assert scan_licences(empty).count() == 0


def test_licence_notices_with_extra_words_are_found(spark):
    # Made-up sources: the notices in their usual lines behind a comment word, or with one word added.
    bsd = ["Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that the following conditions", "are met:"]
    mit = ["Permission is hereby granted, free of charge, to any person obtaining a copy", "of this software and associated documentation files (the \"Software\"), to deal",
           "in the Software without restriction, including without limitation the rights"]
    rows = []
    for label, lines, key_words in (("bsd", bsd, 8), ("mit", mit, 4)):
        rows += [(label, "".join(f"{mark} {line}\n" for line in lines)) for mark in ("dnl", "rem", "c")]
        own = " ".join(lines).split()
        rows += [(label, " ".join([*own[:k], "added", *own[k:]])) for k in range(key_words, 18)]
    rows += [("", "permission is hereby granted to the person in the office to deal with a copy of the letter")]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert {k: r["labels"] for k, r in by_id(scan_licences(docs)).items()} == {k: label for k, (label, _) in enumerate(rows)}


def test_near_copies_form_groups(docs, texts, empty):
    def shingles(text):
        own = words((text or "").translate(LOWER))
        return {tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
                parent = [new if p == old else p for p in parent]
    found = by_id(near_duplicates(docs, width=3, similarity=0.85))
    assert {k: r["component_id"] for k, r in found.items()} == dict(enumerate(parent))
    assert all(r["kept"] == (k == parent[k]) and r["n_shingles"] == len(sets[k]) for k, r in found.items())
    assert near_duplicates(empty).count() == 0


def test_near_copies_of_a_repeated_key(spark):
    rng = random.Random(8)
    first, second = ([str(rng.random()) for _ in range(100)] for _ in range(2))
    rows = [(5, first), (5, second), (7, first[:-1]), (9, second[1:]), (3, first[:50] + second[:50])]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in rows], "doc_id long, text string")
    found = near_duplicates(docs, width=5, similarity=0.8).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(3, 3), (5, 5), (5, 5), (7, 5), (9, 5)]


def test_dropping_a_copy_keeps_other_texts_of_its_id(spark):
    rng = random.Random(9)
    first, second, third = (" ".join(str(rng.random()) for _ in range(100)) for _ in range(3))
    rows = [(3, first), (5, first + " end"), (5, second), (5, second), (None, second + " end"), (None, third), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(3, first), (5, second), (None, third), (6, None)], key=str)


def test_components_do_not_depend_on_link_direction(spark):
    def turned(batches):  # made-up links that point another way each time they are computed
        for batch in batches:
            a, b = batch["a"].to_numpy().copy(), batch["b"].to_numpy().copy()
            turn = np.random.default_rng().random(len(a)) < 0.5
            batch["a"], batch["b"] = np.where(turn, b, a), np.where(turn, a, b)
            yield batch

    links = spark.range(200).selectExpr("2 * id as a", "2 * id + 1 as b").mapInPandas(turned, "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: k - k % 2 for k in range(400)}


def test_classifier_tells_held_out_texts_apart(spark, empty):
    # Invented texts: good ones are varied words, bad ones shout or repeat themselves.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7)))
    good = [" ".join(word() for _ in range(80)) for _ in range(120)]
    bad = [" ".join(word().upper() + "!!" for _ in range(80)) if k % 2 else " ".join([word()] * 80) for k in range(120)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(good + bad)] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(240)], "doc_id long, quality int")
    found = by_id(score_quality(docs, labels, may_learn=F.col("doc_id") % 4 != 2))
    right = [(found[k]["score"] >= 0.7) == (k < 120) for k in range(240) if k % 4 == 2]
    assert sum(right) >= 0.95 * len(right) and 0 <= found[999]["score"] <= 1
    assert score_quality(empty, labels).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[50:80] = vectors[50]  # ties
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] + [1.0] * 15), (None, [1.0] * 16)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    exact = vectors.astype(float)
    for q in range(0, 300, 20):
        scores = (exact * exact[q]).sum(axis=1)
        want = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        assert [r["vec_id"] for r in found if r["query_id"] == q] == want
    assert {r["query_id"] for r in found} == set(range(0, 300, 20))
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_rows_of_one_key_answer_each_other(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (90, 8)).astype(float)
    vectors[:, 0] = 1  # no vector is all zero
    vectors[5] = vectors[4]
    keys = np.where(np.arange(90) % 3 == 0, 7, np.arange(90))
    table = spark.createDataFrame([(int(k), v.tolist()) for k, v in zip(keys, vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, F.lit(True), k=4).orderBy("query_row", "rank").collect():
        found.setdefault((r["query_id"], r["query_row"]), []).append((r["vec_id"], r["score"]))
    want = []
    for q in range(90):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((keys, -scores)) if i != q][:4]
        want.append((int(keys[q]), [(int(keys[i]), float(scores[i])) for i in order]))
    assert sorted((query, best) for (query, _), best in found.items()) == sorted(want)
