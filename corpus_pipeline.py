"""Turn raw documents into a deduplicated, mixed and tokenized training corpus.

``run`` applies ``STAGES`` in order.  Every stage takes the documents that the
one before it kept and writes its own result to shared storage, so a later
failure never repeats earlier work.  Columns that a stage does not need pass
through it unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from emberlake.llm.byte_bpe import encode_documents
from emberlake.llm.jobs import GOOD_SCORE, mix_by_rotating_weights, rank_path
from emberlake.llm.near_duplicates import near_duplicates
from emberlake.llm.quality_classifier import score_quality
from emberlake.llm.source_mixing import word_count
from emberlake.llm.storage import stored
from emberlake.llm.substring_dedup import remove_repeats


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with reserved names for all columns but ``used``, and the columns that give the names back."""
    names = {c: c if c in used else f"_aside_{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(n).alias(c) for c, n in names.items()]


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, finds good.

    Null texts are judged like empty ones, repeated rows each by itself.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    docs, columns = set_aside(docs, "doc_id", "text")
    return score_quality(docs, labels).filter(F.col("score") >= GOOD_SCORE).select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows that share an id are told apart by their texts.  Rows without an id
    come last in that order; of rows equal in id and text one stays.
    """
    row = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    found = near_duplicates(docs.select(row.alias("row"), "text"), width=5, similarity=0.8, key="row")
    copies = found.filter("not kept").select("row.id", "row.text_hash").distinct()
    is_copy = docs["doc_id"].eqNullSafe(copies["id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    return docs.join(copies, is_copy, "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of 50 words or more that stand earlier in the
    corpus.  Texts without such runs stay as they are; texts of nothing else go."""
    docs, columns = set_aside(docs, "doc_id", "text", "n_chars")
    found = remove_repeats(docs, window=50).filter("n_removed < n_words or n_words = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return found.select(*columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, or up to three times.

    Texts without words, null ones too, are never taken.  Null sources are a
    source of their own, and repeated rows are taken each by itself.
    """
    docs, columns = set_aside(docs, "doc_id", "text", "source")
    mixed = mix_by_rotating_weights(docs.withColumn("size", word_count("text")))
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.withColumn("copy", times).select(*columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids in ``token_ids``, which replaces a column of that name.

    Null and empty texts have no ids; all rows stay, repeated ones too.
    """
    return encode_documents(docs, rank_path())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
