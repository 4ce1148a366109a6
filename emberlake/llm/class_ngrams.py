"""Language-model scores from a class-based bigram model.

Words fall into classes; a token's probability is the probability of its class
after the class before it, times the word's share of its class.  Exchange
clustering moves words to the class that makes the corpus likeliest.  It starts
from classes of the most frequent words, moved one at a time; then, pass by
pass, every word seen twice or more moves by the classes of all its neighbours.
Counts come from every text that the model may learn from; words seen once
stand for all unseen ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from emberlake.llm.storage import in_blocks, stored
from emberlake.llm.words import LOWER, Words, small_slices, words_of

#: How many words the first classes are made from.
CORE_WORDS = 500
#: How often all words move at most.
PASSES = 4
CLASSES = 24
#: Class 0 holds only the end of a text; the last class the words seen once or never.
RARE = CLASSES + 1
KINDS = CLASSES + 2
#: What is counted around a word: classes before it, classes after it, and itself after itself.
AROUND = 2 * RARE + 1
END = np.uint64(0x0123456789ABCDEF)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with an end after each text's last, and the bounds of the texts."""
    return np.insert(words.hashes, words.offsets[1:], END), words.offsets + np.arange(len(words.offsets))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in (part for whole in batches for part in small_slices(whole, 0)):
        yield _tokens(words_of(batch.column(0), LOWER))[0]


def frequent_words(texts: DataFrame) -> np.ndarray:
    """The ``CORE_WORDS`` most frequent words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _runs(batches):
            values, n = np.unique(tokens[tokens != END], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["word", "n"])

    top = (
        texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word").limit(CORE_WORDS).toArrow()
    )
    return np.sort(top["word"].to_numpy().astype(np.int64).view(np.uint64)) if top.num_rows else np.zeros(0, np.uint64)


def _core_places(tokens: np.ndarray, core: np.ndarray) -> np.ndarray:
    """0 for an end, 1 + place for a core word, -1 for others."""
    if not len(core):
        return np.where(tokens == END, 0, -1)
    at = np.minimum(np.searchsorted(core, tokens), len(core) - 1)
    return np.where(tokens == END, 0, np.where(core[at] == tokens, at + 1, -1))


def core_bigrams(texts: DataFrame, core: np.ndarray) -> np.ndarray:
    """How often each core word, or an end, directly follows another."""
    size = len(core) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size * size, np.int64)
        for tokens in _runs(batches):
            at = np.append(0, _core_places(tokens, core))
            both = (at[:-1] >= 0) & (at[1:] >= 0)
            sums += np.bincount(at[:-1][both] * size + at[1:][both], minlength=size * size)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["pair", "n"])

    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    if found.num_rows:
        out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size, size)


def _weight(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def move_gains(between: np.ndarray, own: np.ndarray, before: np.ndarray, after: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """How likely the corpus is with each word in each of the classes 1 to ``CLASSES``, up to a constant for each word.

    Words are rows: the class each is in (``RARE`` for none), how often each
    class stands before and after it, and how often it follows itself.
    ``between`` counts class pairs, those words included.  Only the classes
    that do stand next to a word are weighed, few for most words.
    """
    mine = own[:, None] == np.arange(1, CLASSES + 1)
    gain = np.zeros(mine.shape)
    for cells, extra, other in ((between, after, before), (between.T, before, after)):
        word, near = np.nonzero(extra)
        n = extra[word, near][:, None]
        # What each cell holds without the word itself.
        held = cells.T[near, 1:] - mine[word] * n
        at_own = near == own[word]
        held[at_own] -= other[word[at_own], 1:] + mine[word[at_own]] * twice[word[at_own], None]
        if len(word):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            gain[word[starts]] += np.add.reduceat(_weight(held + n) - _weight(held), starts)
        added = (extra.sum(axis=1) + twice)[:, None]
        # A class keeps its places next to the word wherever the word goes.
        totals = cells.sum(axis=1)[1:] - mine * added + (own == RARE)[:, None] * other[:, 1:]
        gain -= _weight(totals + added) - _weight(totals)
    # The cell of a class with itself changes once, by everything at once.
    word, kind = np.nonzero((after[:, 1:] > 0) & (before[:, 1:] > 0) | (twice > 0)[:, None])
    a, b, t = after[word, kind + 1], before[word, kind + 1], twice[word]
    cell = np.diagonal(between)[kind + 1] - mine[word, kind] * (a + b + t)
    gain[word, kind] += _weight(cell + a + b + t) - _weight(cell + a) - _weight(cell + b) + _weight(cell)
    return gain


def exchange_classes(bigrams: np.ndarray, passes: int = 12) -> np.ndarray:
    """Classes 1 to ``CLASSES`` for the words 1, 2, ... behind ``bigrams``; 0 is the end."""
    size = len(bigrams)
    by_count = np.argsort(-bigrams[1:].sum(axis=1), kind="stable") + 1
    classes = np.zeros(size, np.int64)
    classes[by_count] = np.arange(size - 1) % CLASSES + 1
    held = np.eye(CLASSES + 1)[classes]
    between = held.T @ bigrams @ held
    for _ in range(passes):
        moved = 0
        for word in by_count:
            now, twice = classes[word], bigrams[word, word]
            held[word] = 0
            after, before = bigrams[word] @ held, bigrams[:, word] @ held
            best = int(move_gains(between, np.array([now]), before[None], after[None], np.array([twice])).argmax()) + 1
            moved += best != now
            classes[word] = best
            held[word, best] = 1
            for kind, sign in ((now, -1), (best, 1)):
                between[kind] += sign * after
                between[:, kind] += sign * before
                between[kind, kind] += sign * twice
        if not moved:
            break
    return classes


def likeliest_classes(widths: np.ndarray, places: np.ndarray, times: np.ndarray, now: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The best class of each word while all others stay; ``now`` is ``RARE`` for words without a class.

    ``widths`` says how many of the ``places`` around a word, and of their ``times``, are its own.
    """
    out = np.zeros(len(now), np.uint8)
    ends = np.append(0, np.cumsum(widths, dtype=np.int64))
    for at in range(0, len(now), 1024):
        own = now[at : at + 1024].astype(np.int64)
        mine = slice(ends[at], ends[at + len(own)])
        around = np.zeros((len(own), AROUND))
        around[np.repeat(np.arange(len(own)), widths[at : at + 1024]), places[mine]] = times[mine]
        gains = move_gains(between, own, around[:, :RARE], around[:, RARE:-1], around[:, -1])
        out[at : at + 1024] = gains.argmax(axis=1) + 1
    return out


def added_up(rows: DataFrame, column: str, size: int) -> np.ndarray:
    """The sum of all arrays in a column, each null or of ``size`` numbers.  Tasks add up their own rows first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += batch.column(0).flatten().to_numpy().reshape(-1, size).sum(axis=0)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["k", "n"])

    out = np.zeros(size)
    for row in rows.select(column).mapInArrow(add, "k long, n double").groupBy("k").agg(F.sum("n").alias("n")).collect():
        out[row["k"]] = row["n"]
    return out


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers, all lowest bytes first: small numbers then compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def score_texts(docs: DataFrame, may_learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those where ``may_learn`` holds.

    Words are runs without ASCII white space, A-Z in lower case; the end of a
    text counts as a token.  Returns per row the key, ``learned``, ``n_tokens``,
    ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score``
    (single words, half a count added to each) and ``score`` (this model).
    Null texts count as empty, and a null ``may_learn`` as false.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(may_learn, F.lit(False)).alias("learned"), F.col(text).alias("text"))
    lessons = rows.filter("learned").select("text")
    core = frequent_words(lessons)
    classes = exchange_classes(core_bigrams(lessons, core))

    blocks = in_blocks(rows, F.xxhash64("key", "text"))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def vocabulary(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct tokens in shard order, the shards' bounds in it, and each token's place."""
        values, place = np.unique(tokens, return_inverse=True)
        shard = (values % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return values[order], np.searchsorted(shard[order], np.arange(shards + 1)), rank[place]

    def look_around(block: pa.Table, replies: pa.Table | None = None) -> pa.Table:
        """What stands around each word of a block, by the classes in ``replies`` or else those of the core words."""
        tokens, bounds = _tokens(words_of(block["text"], LOWER))
        values, cuts, word = vocabulary(tokens)
        if replies is None:
            places = _core_places(values, core)
            kinds = np.where(places >= 0, classes[places], RARE).astype(np.uint8)
        else:
            kinds = np.frombuffer(b"".join(replies.sort_by("shard")["kinds"].to_pylist()), np.uint8)
        word = word[np.repeat(block["learned"].to_numpy(), np.diff(bounds))]
        near, again = kinds[word].astype(np.int64), np.append(False, word[1:] == word[:-1])
        # Every text starts after an end.
        before, after = np.append(0, near)[:-1], np.append(near, RARE)[1:]
        again &= near > 0
        first, second = ~again & (before < RARE), ~np.append(again, False)[1:] & (after < RARE)
        cells = np.concatenate([
            word[first] * AROUND + before[first], word[second] * AROUND + RARE + after[second], word[again] * AROUND + AROUND - 1
        ])
        cells, n = np.unique(cells, return_counts=True)
        widths = np.bincount(cells // AROUND, minlength=len(values))
        ends = np.searchsorted(cells, cuts * AROUND)
        cut = lambda a, at, pack=np.ndarray.tobytes: pa.array([pack(a[i:j]) for i, j in zip(at[:-1], at[1:])], pa.binary())
        return pa.table({
            "block": pa.array([block["block"][0].as_py()] * shards, pa.int32()), "shard": pa.array(range(shards), pa.int32()),
            "words": cut(values, cuts), "counts": cut(np.bincount(word, minlength=len(values)), cuts, _planes), "kinds": cut(kinds, cuts),
            "widths": cut(widths.astype(np.uint8), cuts), "cells": cut((cells % AROUND).astype(np.uint8), ends), "times": cut(n, ends, _planes),
        })

    def add_up(shard: pa.Table) -> pa.Table:
        """One row with corpus-wide sums for each word, and the place in them of every word a block asked about."""
        read = lambda name, kind: np.frombuffer(b"".join(shard[name].to_pylist()), kind)
        numbers = lambda name: np.concatenate([_from_planes(x) for x in shard[name].to_pylist()])
        values, word = np.unique(read("words", np.uint64), return_inverse=True)
        total = np.bincount(word, weights=numbers("counts"), minlength=len(values)).astype(np.int64)
        now = np.zeros(len(values), np.uint8)
        now[word] = read("kinds", np.uint8)
        cells = np.repeat(word, read("widths", np.uint8)) * AROUND + read("cells", np.uint8)
        cells, at = np.unique(cells, return_inverse=True)
        times = np.bincount(at, weights=numbers("times"), minlength=len(cells)).astype(np.int64)
        near, place = np.divmod(cells, AROUND)
        widths, kind = np.bincount(near, minlength=len(values)), now[near].astype(np.int64)
        # Pairs are counted at their second word, and a word after itself at its own class.
        first = np.where(place == AROUND - 1, kind, place)
        inside = (kind < RARE) & (first < RARE)
        between = np.bincount(first[inside] * RARE + kind[inside], weights=times[inside], minlength=RARE * RARE)
        return pa.table({
            "shard": shard["shard"][:1], "blocks": pa.array([shard["block"].to_pylist()], pa.list_(pa.int32())),
            "sizes": pa.array([[len(w) // 8 for w in shard["words"].to_pylist()]], pa.list_(pa.int32())),
            "word": pa.array([_planes(word)], pa.binary()), "total": pa.array([total.tobytes()], pa.binary()),
            "now": pa.array([now.tobytes()], pa.binary()), "widths": pa.array([widths.astype(np.uint8).tobytes()], pa.binary()),
            "cells": pa.array([place.astype(np.uint8).tobytes()], pa.binary()), "times": pa.array([_planes(times)], pa.binary()),
            "pairs": pa.array([between.tolist()], pa.list_(pa.float64())),
        })

    def move_words(sums: DataFrame, between: np.ndarray) -> DataFrame:
        """Corpus-wide count and new class of every word a block asked about, in its order."""

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (r for batch in batches for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                word, total = _from_planes(row["word"]), np.frombuffer(row["total"], np.int64)
                now, widths = np.frombuffer(row["now"], np.uint8), np.frombuffer(row["widths"], np.uint8)
                kind = np.where(now == 0, 0, RARE).astype(np.uint8)
                moving = (now > 0) & (total > 1)
                theirs = np.repeat(moving, widths)
                places, times = np.frombuffer(row["cells"], np.uint8)[theirs], _from_planes(row["times"])[theirs]
                kind[moving] = likeliest_classes(widths[moving], places, times, now[moving], between)
                in_kind = [np.bincount(kind, weights=total, minlength=KINDS), np.bincount(kind[total > 0], minlength=KINDS)]
                cuts = np.append(0, np.cumsum(row["sizes"]))
                cut = lambda a: pa.array([a[word[i:j]].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
                n = len(row["blocks"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["blocks"], pa.int32()), pa.array([row["shard"]] * n, pa.int32()), cut(total), cut(kind),
                     pa.array([np.concatenate(in_kind).tolist()] + [None] * (n - 1), pa.list_(pa.float64()))],
                    ["block", "shard", "counts", "kinds", "sums"],
                )

        return sums.mapInArrow(move, "block int, shard int, counts binary, kinds binary, sums array<double>")

    seen = "block int, shard int, words binary, counts binary, kinds binary, widths binary, cells binary, times binary"
    answers, previous, best = None, None, -np.inf
    for _ in range(PASSES):
        if answers is None:
            around = blocks.groupBy("block").applyInArrow(lambda block: look_around(block), seen)
        else:
            replies = answers.select("block", "shard", "kinds").groupBy("block")
            around = blocks.groupBy("block").cogroup(replies).applyInArrow(look_around, seen)
        sums = stored(around.groupBy("shard").applyInArrow(
            add_up, "shard int, blocks array<int>, sizes array<int>, word binary, total binary, now binary, "
            "widths binary, cells binary, times binary, pairs array<double>"
        ), "word-neighbours")
        between = added_up(sums, "pairs", RARE * RARE).reshape(RARE, RARE)
        if answers is not None:
            likely = _weight(between).sum() - _weight(between.sum(axis=0)).sum() - _weight(between.sum(axis=1)).sum()
            if likely <= best:  # words that moved at once got in each other's way
                answers = previous
                break
            best = likely
        previous, answers = answers, move_words(sums, between)
    answers = stored(answers, "word-answers")
    in_class, distinct = added_up(answers, "sums", 2 * KINDS).reshape(2, KINDS)
    n_train, n_distinct = in_class.sum(), distinct.sum()
    rare_total = in_class[RARE] + 0.5 * (distinct[RARE] + 1)

    def measure(block: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.sort_by("shard")
        tokens, bounds = _tokens(words_of(block["text"], LOWER))
        word = vocabulary(tokens)[2]
        count = np.frombuffer(b"".join(replies["counts"].to_pylist()), np.int64)[word]
        kind = np.frombuffer(b"".join(replies["kinds"].to_pylist()), np.uint8)[word].astype(np.int64)
        base = np.log10((count + 0.5) / (n_train + 0.5 * (n_distinct + 1)))
        share = np.where(kind == RARE, (count + 0.5) / rare_total, np.maximum(count, 0.5) / np.maximum(in_class[kind], 1))
        # The class before a token is that of the last word not rare; every text starts after an end.
        known = np.append(0, np.where(kind != RARE, np.arange(1, len(kind) + 1), 0))
        history = np.append(0, kind)[np.maximum.accumulate(known)][:-1]
        pairs = history * KINDS + kind
        sums = lambda x: pa.array(np.add.reduceat(x, bounds[:-1]))
        packed = [np.unique(pairs[i:j], return_counts=True) for i, j in zip(bounds[:-1], bounds[1:])]
        return pa.table({
            "key": block["key"], "learned": block["learned"], "n_tokens": pa.array(np.diff(bounds)),
            "n_known": sums((count > 0).astype(np.int64)), "base_score": sums(base), "word_score": sums(np.log10(share)),
            "pairs": pa.array([p.astype(np.int16) for p, _ in packed], pa.list_(pa.int16())),
            "times": pa.array([n.astype(np.int32) for _, n in packed], pa.list_(pa.int32())),
        })

    kind = rows.schema["key"].dataType.simpleString()
    measured = stored(
        blocks.groupBy("block").cogroup(answers.drop("sums").groupBy("block")).applyInArrow(
            measure,
            f"key {kind}, learned boolean, n_tokens long, n_known long, base_score double, word_score double, "
            "pairs array<smallint>, times array<int>",
        ),
        "class-pairs",
    )

    flat = lambda column: column.flatten().to_numpy().astype(np.int64)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(KINDS * KINDS, np.int64)
        for batch in batches:
            np.add.at(n, flat(batch.column(0)), flat(batch.column(1)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], ["pair", "n"])

    steps = np.full(KINDS * KINDS, 0.5)
    counted = measured.filter("learned").select("pairs", "times").mapInArrow(count_pairs, "pair long, n long")
    for row in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        steps[row["pair"]] += row["n"]
    steps = steps.reshape(KINDS, KINDS)
    steps = np.log10(steps / steps.sum(axis=1, keepdims=True)).ravel()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column(6), batch.column(7)
            lengths = pairs.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(lengths)), lengths)
            score = batch.column(5).to_numpy() + np.bincount(row, weights=steps[flat(pairs)] * flat(times), minlength=len(lengths))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(np.full(len(lengths), int(n_train))), batch.column(4), pa.array(score)],
                [key, "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return measured.mapInArrow(
        finish, f"`{key}` {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
