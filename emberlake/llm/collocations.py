"""Phrases whose words stand together more often than their parts suggest.

Each phrase that is frequent keeps a stripe: a counter of the words that follow
it.  Slices of the corpus build stripes for the phrases they hold, and equal
entries of all slices' stripes are added up.  Words come first, then the
stripes of frequent words give pairs, those of frequent pairs give triples, and
so on; a rare phrase never gets a stripe, since nothing longer can be frequent.
The added-up stripes hold everything the scores need: how often a phrase occurs,
how often its parts do, and how often its commonest extension does.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from emberlake.llm.storage import stored
from emberlake.llm.words import PIECES, mix, small_slices, spread, words_of

SLICE_BYTES = 12 << 20
#: A shard adds up about as many entries as this number of slices has.
SLICES_PER_SHARD = 2
_TURN = np.uint64(0x9E3779B97F4A7C15)


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, all lowest bytes first: small numbers then compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def cut_slice(langs: list[str], texts: pa.Array) -> pa.RecordBatch:
    """One row for a slice of texts: its words in order as numbers, 0 where a
    piece ends, and what each number stands for."""
    words = words_of(texts, PIECES)
    names = sorted(set(langs))
    lang = np.array([names.index(x) for x in langs], np.int64)[words.rows()] if names else np.zeros(0, np.int64)
    own = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in names], np.uint64)
    keys = mix(words.hashes ^ own[lang]) if names else words.hashes
    keys, first, number, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-counts)  # frequent words get small numbers
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    keys, first = keys[order], first[order]

    marks = np.flatnonzero(PIECES.gap[words.data] & (words.data != 32) & (words.data != 9))
    ends_piece = np.searchsorted(marks, words.ends[:-1]) != np.searchsorted(marks, words.starts[1:])
    ends_piece |= np.diff(words.rows()) > 0
    tokens = np.insert(rank[number] + 1, np.flatnonzero(ends_piece) + 1, 0)
    sizes = (words.ends - words.starts)[first]
    letters = PIECES.fold[words.data[spread(words.starts[first], sizes)]]
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    spelled = pa.StringArray.from_buffers(len(first), offsets.buffers()[1], pa.py_buffer(letters.tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array([uuid.uuid4().int >> 65]), pa.array([_packed(tokens)], pa.binary()), pa.array([keys.tobytes()], pa.binary()),
         pa.ListArray.from_arrays(pa.array([0, len(first)], pa.int32()), spelled), pa.array([lang[first].astype(np.int32)], pa.list_(pa.int32())),
         pa.array([names], pa.list_(pa.string())), pa.array([np.bincount(lang, minlength=len(names))], pa.list_(pa.int64()))],
        ["slice", "tokens", "keys", "words", "word_lang", "langs", "lang_words"],
    )


class Stripes:
    """The phrases of one size in a slice, as stripes of the frequent ones that are a word shorter."""

    def __init__(self, tokens: np.ndarray, keys: np.ndarray):
        self.tokens, self.keys, self.size = tokens - 1, keys, 1
        self.starts = np.flatnonzero(tokens)
        self.phrase = self.tokens[self.starts]
        self.hashes, self.counts = keys, np.bincount(self.phrase, minlength=len(keys))

    def grow(self, frequent: np.ndarray) -> None:
        """Go on to phrases one word longer whose beginning and end are both frequent."""
        prefix = np.full(len(self.tokens) + 1, -1)
        keep = frequent[self.phrase]
        prefix[self.starts[keep]] = self.phrase[keep]
        self.starts = np.flatnonzero((prefix[:-1] >= 0) & (prefix[1:] >= 0))
        stripe, word = prefix[self.starts], self.tokens[self.starts + self.size]
        entries, self.phrase, self.counts = np.unique(
            stripe * max(len(self.keys), 1) + word, return_inverse=True, return_counts=True)
        stripe, word = np.divmod(entries, max(len(self.keys), 1))
        self.hashes = mix(self.hashes[stripe] * _TURN + self.keys[word])
        self.size += 1

    def by_shard(self, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The phrases ordered by shard, the shards that have any, and where each begins.
        A stripe is dealt out by its words too, so that none is too long for a task."""
        shard = (self.hashes % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        used, begins = np.unique(shard[order], return_index=True)
        return order, used, np.append(begins, len(order))

    def answered(self, replies: list[dict], shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which phrases are frequent, those that this slice reports, and their counts."""
        order, used, begins = self.by_shard(shards)
        frequent, own, totals = np.zeros(len(order), bool), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for reply in replies:
            k = np.searchsorted(used, reply["shard"])
            here = order[begins[k] : begins[k + 1]]
            frequent[here] = np.unpackbits(np.frombuffer(reply["frequent"], np.uint8), count=len(here)).astype(bool)
            own.append(here[np.frombuffer(reply["own"], np.int32)])
            totals.append(np.frombuffer(reply["totals"], np.int64))
        return frequent, np.concatenate(own), np.concatenate(totals)


_REPLY = "slice long, size int, shard int, frequent binary, own binary, totals binary"


def frequent_phrases(docs: DataFrame, least: int, longest: int, text: str, lang: str) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more
    in a language: (lang, words, a); and the number of words per language: (lang, n)."""
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in small_slices(whole, 1, SLICE_BYTES)):
            yield cut_slice(batch.column(0).to_pylist(), batch.column(1))

    slices = stored(docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), text).mapInArrow(
        cut, "slice long, tokens binary, keys binary, words array<string>, word_lang array<int>, langs array<string>, lang_words array<long>"
    ), "phrase-slices", rows_per_file=1)
    # Shards grow in number with the corpus, not in size.
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), slices.count() // SLICES_PER_SHARD)

    def replayed(own: pa.Table, replies: pa.Table, most: int) -> Iterator[tuple]:
        """The slice's stripes, size by size, with the replies to each."""
        stripes = Stripes(_unpacked(own["tokens"][0].as_py()), np.frombuffer(own["keys"][0].as_py(), np.uint64))
        replies = replies.to_pylist()
        for size in range(1, most + 1):
            answer = stripes.answered([r for r in replies if r["size"] == size], shards)
            yield stripes, *answer
            stripes.grow(answer[0])
        yield stripes, None, None, None

    def ask(size: int, own: pa.Table, replies: pa.Table) -> pa.Table:
        *_, (stripes, _, _, _) = replayed(own, replies, size - 1)
        order, used, begins = stripes.by_shard(shards)
        cut = lambda values, pack: pa.array([pack(values[order[i:j]]) for i, j in zip(begins[:-1], begins[1:])][: len(used)], pa.binary())
        return pa.table({
            "slice": pa.array([own["slice"][0].as_py()] * len(used), pa.int64()), "shard": pa.array(used, pa.int32()),
            "hashes": cut(stripes.hashes, np.ndarray.tobytes), "counts": cut(stripes.counts, _packed),
        })

    def add_up(size: int, shard: pa.Table) -> pa.Table:
        """Add equal entries of all slices; the first slice of a frequent one is to report it."""
        lists = [np.frombuffer(x, np.uint64) for x in shard["hashes"].to_pylist()]
        bounds = np.cumsum([0, *map(len, lists)])
        _, first, entry = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
        counts = np.concatenate([_unpacked(x) for x in shard["counts"].to_pylist()])
        totals = np.zeros(len(first), np.int64)
        np.add.at(totals, entry, counts)
        frequent = (totals >= least)[entry]
        reports = np.zeros(len(entry), bool)
        reports[first] = totals >= least
        own = [np.flatnonzero(reports[i:j]) for i, j in zip(bounds, bounds[1:])]
        binary = lambda parts: pa.array([p.tobytes() for p in parts], pa.binary())
        return pa.table({
            "slice": shard["slice"], "size": pa.array([size] * len(lists), pa.int32()), "shard": shard["shard"],
            "frequent": binary(np.packbits(frequent[i:j]) for i, j in zip(bounds, bounds[1:])),
            "own": binary(o.astype(np.int32) for o in own), "totals": binary(totals[entry[i + o]] for i, o in zip(bounds, own)),
        })

    by_slice = slices.select("slice", "tokens", "keys").groupBy("slice")

    def counted(size: int, replies: DataFrame) -> DataFrame:
        asked = by_slice.cogroup(replies.groupBy("slice")).applyInArrow(
            lambda own, said: ask(size, own, said), "slice long, shard int, hashes binary, counts binary")
        return asked.groupBy("shard").applyInArrow(lambda shard: add_up(size, shard), _REPLY)

    replies = spark.createDataFrame([], _REPLY)
    for size in range(1, longest + 1):
        replies = replies.union(stored(counted(size, replies), "phrase-replies"))

    def report(own: pa.Table, said: pa.Table) -> pa.Table:
        words, langs = own["words"].combine_chunks().values, own["langs"].combine_chunks().values
        word_lang, parts = own["word_lang"].combine_chunks().values.to_numpy(), []
        for stripes, _, mine, totals in replayed(own, said, longest):
            if mine is not None and len(mine):
                somewhere = np.zeros(len(stripes.hashes), np.int64)
                somewhere[stripes.phrase] = stripes.starts
                found = stripes.tokens[somewhere[mine][:, None] + np.arange(stripes.size)]
                cuts = pa.array(np.arange(len(mine) + 1) * stripes.size, pa.int32())
                parts.append(pa.table({
                    "lang": langs.take(pa.array(word_lang[found[:, 0]])),
                    "words": pa.ListArray.from_arrays(cuts, words.take(pa.array(found.ravel()))), "a": pa.array(totals),
                }))
        kind = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("a", pa.int64())])
        return pa.concat_tables([kind.empty_table(), *parts])

    found = slices.drop("lang_words").groupBy("slice").cogroup(replies.groupBy("slice")).applyInArrow(
        report, "lang string, words array<string>, a long")
    sizes = slices.select(F.explode(F.arrays_zip("langs", "lang_words")).alias("of")).groupBy(F.col("of.langs").alias("lang"))
    return stored(found, "phrases"), sizes.agg(F.sum("of.lang_words").alias("n"))


def collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, most: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words in each language.

    Words are runs without spaces and tabs, A-Z in lower case, and phrases never
    reach over ``.,;:!?`` or a line end.  A phrase that occurs ``a`` times
    (``least`` or more) and is cut in two parts that occur ``l`` and ``r`` times
    scores ``2000000 * a // (l + r)``; its lowest cut counts, the earliest if
    equal.  A phrase is left out if a phrase one word longer or more that
    contains it occurs at least 0.8 times as often.  Returns (lang, rank, phrase,
    a, l, r, n, score), ``n`` being all words of the language; ties go to the
    higher ``a``, then to the smaller phrase.  Null texts have no words, a null
    language is ``und``, repeated rows count each, other columns are left out.
    Phrases are told apart by 64-bit hashes while they are counted.
    """
    phrases, sizes = frequent_phrases(docs, least, longest, text, lang)
    joined = lambda words: F.concat_ws(" ", words)
    part = lambda first, size: joined(F.slice("words", first, size))
    size = F.size("words")
    known = phrases.select("lang", joined("words").alias("part"), "a")
    cuts = (
        phrases.filter(size >= 2)
        .select("lang", joined("words").alias("phrase"), "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest"))
        .join(known.select("lang", F.col("part").alias("first"), F.col("a").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("part").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr("(2000000BD * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + r)"))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A stripe's largest entry; a phrase in the middle of a longer one is as frequent with one word less around it.
    within = F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1)))
    longer = phrases.filter(size >= 3).select("lang", within.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left").filter("longer is null or 5 * longer < 4 * a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= most)
        .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
