"""Jobs over stored tables: each reads whole tables from a folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from emberlake.llm.byte_bpe import token_digests
from emberlake.llm.class_ngrams import score_texts
from emberlake.llm.collocations import collocations
from emberlake.llm.hash_ring import shard_rows
from emberlake.llm.inner_products import largest_products
from emberlake.llm.licence_scan import scan_licences
from emberlake.llm.near_duplicates import near_duplicates
from emberlake.llm.quality_classifier import score_quality
from emberlake.llm.quality_rules import apply_quality_rules
from emberlake.llm.source_mixing import mix_sources, rotating_weights, source_targets, word_count
from emberlake.llm.storage import stored
from emberlake.llm.substring_dedup import remove_repeats
from emberlake.llm.token_alignment import align_tokens
from emberlake.llm.vector_search import nearest_neighbours

GOOD_SCORE = 0.7
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ENGLISH_RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return token_digests(_table(spark, folder, "documents"), rank_path())


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts."""
    return shard_rows(_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at weights 1, 2, 3, ... takes from each document."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    sized = stored(sized, "document-sizes")  # the mix reads the sizes several times, the texts once
    return mix_by_rotating_weights(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_by_rotating_weights(sized: DataFrame) -> DataFrame:
    """``mix_sources`` with weights 1, 2, 3 given to the sources in turn."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_sources(sized, source_targets(rotating_weights(sources)))


def judge_documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents under risk-controlled rules."""
    return apply_quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of all documents."""
    return scan_licences(_table(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def rank_whole_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every embedding whose id is divisible by 50, in steps of 1/256.

    Embeddings that hold a null, an infinity or a NaN take no part.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.when(finite, whole).alias("vector"))
    return largest_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def align_tokenizations(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links between the byte-level and the SentencePiece tokens of all documents."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokens(
        _table(spark, folder, "documents"), os.path.join(tokenizers, ENGLISH_RANK_FILE), os.path.join(tokenizers, PIECE_FILE))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of 2 to 4 words in each language of the documents."""
    return collocations(_table(spark, folder, "documents"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labels is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, _table(spark, folder, "labels"), may_learn=~held_out)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a fifth of them is held out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(_table(spark, folder, "documents"), may_learn=~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without words that lie in a 20-word run found earlier, as counts and digests."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, similarity 0.85 or more."""
    return near_duplicates(_table(spark, folder, "documents"), width=3, similarity=0.85).drop("set_id")
