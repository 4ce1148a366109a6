"""Largest inner products against sorting all of them."""

import numpy as np
from pyspark.sql import functions as F

from emberlake.llm.inner_products import largest_products, whole_scores

SCHEMA = "vec_id long, vector array<long>, score string"


def test_largest_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("emberlake.llm.inner_products.VECTOR_BLOCK", 64)  # several blocks
    monkeypatch.setattr("emberlake.llm.inner_products.QUERY_BLOCK", 8)
    rng = np.random.default_rng(4)
    # Few directions and very different lengths, so that bounds leave most vectors out.
    vectors = np.rint(rng.normal(size=(400, 3)) @ rng.normal(size=(3, 12)) * rng.exponential(60, (400, 1))).astype(int)
    vectors[100:200] = vectors[100]  # ties
    vectors[7] = 0
    keys = np.arange(400)
    keys[390:] = 40  # one key on many rows
    rows = [(int(k), v.tolist(), "own") for k, v in zip(keys, vectors)]
    rows += [(1000, None, None), (1050, [None] * 12, None), (None, [10**6] * 12, None), (1100, [5, 5], None), (1101, [1, 2], None)]
    found = largest_products(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, k=5).collect()
    want = []
    for q in np.flatnonzero(keys % 10 == 0):
        scores = vectors @ vectors[q]
        best = [k for k in np.lexsort((keys, -scores)) if k != q][:5]
        want += [(keys[q], n, keys[k], scores[k]) for n, k in enumerate(best, 1)]
    want += [(1100, 1, 1101, 15)]  # its only companion of this size
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == sorted(want)
    assert len({(r["query_row"], r["rank"]) for r in found}) == len(found)


def test_no_vectors_and_few_vectors(spark):
    assert largest_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    few = spark.createDataFrame([(1, [2, 3], None), (2, [-4, 1], None)], SCHEMA)
    found = largest_products(few, F.lit(True), k=5).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == [(1, 1, 2, -5), (2, 1, 1, -5)]


def test_repeated_blocks_are_never_broadcast(spark, capsys):
    few = spark.createDataFrame([(1, [2, 3], None), (2, [-4, 1], None)], SCHEMA)
    largest_products(few, F.lit(True)).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_huge_scores_stop_at_the_limit():
    assert whole_scores(np.array([[2**40, 1], [3, 4]]), np.array([2**40, 2])).tolist() == [2**63 - 1, 3 * 2**40 + 8]
