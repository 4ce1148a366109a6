"""Every stage of the corpus pipeline on made-up documents whose extra columns have names that the stages use."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES

CLASHING = ["quality", "block", "size", "target", "score", "copies", "copy", "n_words", "n_removed", "kept_text", "source_size", "key", "row"]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(70))
    rows = []
    for k in range(90):
        text = " ".join(word() for _ in range(120))
        rows.append((k, f"{text} {passage}" if k % 10 == 0 else text, rng.choice(["web", "books", None])))
    rows += [(200, rows[1][1], "web"), (201, None, "web"), (202, "", None), (None, "no id at all", "web"), (1, "the id again", "books")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} "), F.coalesce("doc_id", F.lit(-1))) for c in CLASHING})
    folder = str(tmp_path_factory.mktemp("corpus"))
    # Every text is labelled good, so that the classifier keeps all.
    docs.select("doc_id", F.lit(1).alias("quality")).filter("doc_id is not null").distinct().write.parquet(f"{folder}/labels.parquet")
    return docs, folder


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage_keeps_extra_columns(spark, documents, name, stage):
    docs, folder = documents
    found = stage(spark, docs, folder)
    assert found.columns[: len(docs.columns)] == docs.columns
    rows = found.collect()
    assert all(r[c] == f"{c} {-1 if r['doc_id'] is None else r['doc_id']}" for r in rows for c in CLASHING)
    left = {(r["doc_id"], r["text"]) for r in rows}
    given = {(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()}
    if name in ("quality classifier", "tokenizing"):
        assert left == given and len(rows) == docs.count()
    if name == "near duplicates":
        assert {k for k, _ in given - left} == {200}
    if name == "repeated passages":  # the copy goes, and the passage stays in the first document only
        assert {k for k, _ in given - left} == {200, *range(10, 90, 10)} and len(rows) == docs.count() - 1
    if name == "source mixing":
        assert left <= given and all(text for _, text in left)
    assert stage(spark, docs.limit(0), folder).count() == 0
