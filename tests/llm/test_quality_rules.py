"""Cutoffs of the quality rules on made-up counts of signs."""

from pyspark.sql import functions as F

from emberlake.llm.quality_rules import controlled_cutoffs, rejected_by

SIGNS = ["n_symbols", "n_capitals", "n_exclaimed", "n_repeat_words", "n_dup_lines"]


def good_texts(spark, n, hit_per_sign):
    """``n`` texts of 1000 words for each of two languages; each sign is frequent in its own few of them."""
    rows = spark.range(2 * n).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < n, "a").otherwise("b").alias("lang"),
        F.lit(1000).alias("n_words"), F.lit(1000).alias("word_chars"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(100_000)).alias("at"),
    )
    step = int(100_000 * hit_per_sign)
    signs = [F.when(F.col("at").between(i * step, (i + 1) * step - 1), 450).otherwise(10).alias(c) for i, c in enumerate(SIGNS)]
    return rows.select("doc_id", "lang", "n_words", "word_chars", *signs)


def test_rules_together_stay_within_the_risk(spark):
    # Each rule alone would reject 0.6 % of the good texts, all of them 3 %.
    good = good_texts(spark, 20_000, 0.006)
    limits = controlled_cutoffs(good, "doc_id", "lang", 0.01, 0.95)
    shares = good.join(limits, "lang").groupBy("lang").agg(F.avg(rejected_by(F.col("limits")).cast("int")).alias("share")).collect()
    assert len(shares) == 2 and all(r["share"] <= 0.01 for r in shares)


def test_cutoffs_are_as_strict_as_good_texts_allow(spark):
    limits = controlled_cutoffs(good_texts(spark, 20_000, 0.0005), "doc_id", "lang", 0.01, 0.95).collect()
    assert len(limits) == 2 and all(set(r["limits"].values()) == {0.02} for r in limits)


def test_few_labels_prove_nothing(spark):
    assert controlled_cutoffs(good_texts(spark, 300, 0.0), "doc_id", "lang", 0.01, 0.95).count() == 0
