"""Quality rules whose cutoffs carry a guarantee against rejecting good texts.

Each rule rejects texts with a high rate of something bad.  How high is
decided per stratum on labelled texts.  A third of the good ones proposes sets
of cutoffs, from strict to lenient.  On the others an exact binomial test must
show, at a confidence corrected for all sets and strata tried, that the rules
of a set together reject at most ``risk`` of the good texts.  The strictest
set that passes applies; a stratum with too few labels keeps everything.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from emberlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Rule name -> rate over the counted columns of ``count_signs``.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: F.col("n_symbols") / F.col("n_words"),
    "shouting": lambda: F.col("n_capitals") / F.col("word_chars"),
    "exclaiming": lambda: F.col("n_exclaimed") / F.col("n_words"),
    "repeated_words": lambda: F.col("n_repeat_words") / F.col("n_words"),
    "repeated_lines": lambda: F.col("n_dup_lines") / F.col("n_words"),
}
CUTOFFS = [0.02, 0.04, 0.06, 0.08, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
#: The share of the allowed rejections that each proposed set of cutoffs uses up, strictest set first.
SHARES = [0.8, 0.6, 0.4, 0.2, 0.0]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words inside ``width``-word windows that stand twice or more in ``words``."""

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, width))))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = _let(ordered, lambda s: F.filter(
            s, lambda x, i: x["h"].eqNullSafe(F.get(s, i + 1)["h"]) | x["h"].eqNullSafe(F.get(s, i - 1)["h"])))
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        gaps = _let(places, lambda p: F.transform(
            p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width)))))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(
        windows(h), lambda f: F.when(F.size(F.array_distinct(f)) == F.size(f), F.lit(0)).otherwise(covered(f))))


def count_signs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """The ``keep`` columns and counts over each whole text; a null text has none.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in repeated
    3-word windows), n_capitals and n_exclaimed (exclamation marks).
    """
    t = F.coalesce(F.col(text), F.lit(""))
    without = lambda chars: F.length(t) - F.length(F.translate(t, chars, ""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD))
    words = F.regexp_extract_all(t, F.lit(WORD), F.lit(0))
    return docs.select(
        *keep,
        F.length(F.translate(t, " \t\n\x0b\f\r", "")).alias("word_chars"),
        without(SYMBOLS).alias("n_symbols"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        without("!").alias("n_exclaimed"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        _let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w).alias("r"))).alias("w"),
    ).select(
        *keep,
        F.col("w.n").cast("long").alias("n_words"),
        *(F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")),
        F.col("w.r").cast("long").alias("n_repeat_words"),
        *(F.col(c).cast("long").alias(c) for c in ("n_capitals", "n_exclaimed")),
    )


def _log_gamma(x: Column) -> Column:
    """ln Γ(x) for x >= 1: Stirling's series at x + 8, stepped back."""
    z = x + 8
    series = (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    for k in range(8):
        series = series - F.ln(x + k)
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) where k is below the mean, otherwise 1.

    Sums downward from k, where terms shrink fast enough that some multiple
    of sqrt(n) of them hold all the weight that a double can show.
    """
    k, n = k.cast("double"), n.cast("double")
    log_top = (
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    steps = F.least(k, F.ceil(12 * F.sqrt(n)) + 50).cast("int")
    sums = F.aggregate(
        F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda a, j: _let(a["term"] * (k - j + 1) / (n - k + j) * ((1 - p) / p),
                          lambda t: F.struct(t.alias("term"), (a["sum"] + t).alias("sum"))),
        lambda a: a["sum"],
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(log_top) * sums)


def rejected_by(limits: Column) -> Column:
    """Whether any rule finds more than its cutoff in the map ``limits``; rules without one reject nothing."""
    over = F.lit(False)
    for rule, rate in RULES.items():
        found = F.when(F.col("n_words") > 0, rate()) > F.try_element_at(limits, F.lit(rule))
        over = over | F.coalesce(found, F.lit(False))
    return over


def counted_excess(good: DataFrame, key: str, stratum: str) -> DataFrame:
    """How many texts go equally far: (stratum, proposes, one column a rule, texts).

    A rule's column holds the largest of ``CUTOFFS`` that the text exceeds, or
    null.  These few rows stand for all texts in every later step.
    """
    cutoffs = F.array(*map(F.lit, CUTOFFS))
    excess = [_let(rate(), lambda r: F.array_max(F.filter(cutoffs, lambda c: c < r))).alias(rule) for rule, rate in RULES.items()]
    proposes = (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("proposes")
    return good.select(stratum, proposes, *excess).groupBy(stratum, "proposes", *RULES).agg(F.count("*").alias("texts"))


def proposed_cutoffs(excess: DataFrame, stratum: str, risk: float) -> DataFrame:
    """(stratum, sets): for each of ``SHARES`` a map from rule to cutoff.

    Every rule gets an equal part of the share, and the strictest cutoff that
    rejects no more than that of the texts behind ``excess``.
    """
    over = lambda rule, cutoff: F.sum(F.when(F.col(rule) >= cutoff, F.col("texts")).otherwise(0))
    rejected = [F.array(*(over(rule, cutoff) for cutoff in CUTOFFS)).alias(rule) for rule in RULES]
    counts = excess.groupBy(stratum).agg(F.sum("texts").alias("n"), *rejected)
    cutoffs = F.array(*map(F.lit, CUTOFFS))

    def strictest(rule: str, share: float) -> Column:
        most = F.col("n") * (share * risk / len(RULES))
        return F.get(cutoffs, F.size(F.filter(rule, lambda x: x > most)))  # counts fall as cutoffs rise

    sets = [F.create_map(*(c for rule in RULES for c in (F.lit(rule), strictest(rule, share)))) for share in SHARES]
    return counts.select(stratum, F.array(*sets).alias("sets"))


def controlled_cutoffs(good: DataFrame, key: str, stratum: str, risk: float, confidence: float) -> DataFrame:
    """(stratum, limits): the strictest set of cutoffs proven to reject at most
    ``risk`` of the good texts behind ``good``, all rules taken together."""
    excess = counted_excess(good, key, stratum)

    def rejected(nth: int) -> Column:
        over = F.lit(False)
        for rule in RULES:
            over = over | F.coalesce(F.col(rule) >= F.col("sets")[nth][rule], F.lit(False))
        return F.sum(F.when(over, F.col("texts")).otherwise(0))

    tests = (
        excess.filter("not proposes").join(proposed_cutoffs(excess.filter("proposes"), stratum, risk), stratum)
        .groupBy(stratum).agg(F.sum("texts").alias("n"), F.first("sets").alias("sets"),
                              F.array(*map(rejected, range(len(SHARES)))).alias("rejected"))
        .select(stratum, "n", "sets", F.count("*").over(Window.partitionBy()).alias("strata"), F.posexplode("rejected").alias("nth", "k"))
    )
    error = (1 - confidence) / (F.col("strata") * len(SHARES))
    return (
        tests.filter(binomial_tail(F.col("k"), F.col("n"), risk) <= error)
        .groupBy(stratum).agg(F.min_by(F.get("sets", "nth"), "nth").alias("limits"))
    )


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
    risk: float = 0.01, confidence: float = 0.95,
) -> DataFrame:
    """Count signs of bad text in every row and decide which rows to keep.

    ``labels`` has ``key`` and ``quality`` (1: good).  A row fails outright
    (``base_failed``) with fewer than 50 words or more than half of its words
    in repeated windows; other rows are kept unless the risk-controlled rules of
    their stratum reject them.  Null strata form one of their own; repeated
    rows are judged each by itself.
    """
    signs = stored(count_signs(docs.withColumn("_stratum", F.coalesce(F.col(stratum), F.lit(""))), text, (key, "_stratum")), "signs")
    good = labels.filter("quality = 1").select(key).distinct()
    judged = signs.filter("n_words > 0").join(good, key, "left_semi")
    cutoffs = controlled_cutoffs(judged, key, "_stratum", risk, confidence)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return signs.join(cutoffs, "_stratum", "left").select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~rejected_by(F.col("limits"))).alias("kept"),
    )
