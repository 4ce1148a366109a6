"""Remove passages that stand earlier in the corpus, by difference-cover anchors.

Hashing every window of every text is costly to shuffle.  Instead, short
windows (anchors) are hashed only at positions that are in a difference cover
modulo a period.  By the cover's property, two equal long windows always have
an anchor at the same offset, wherever they start.  Anchors found twice mark
the places worth extending to full windows, and full windows decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from emberlake.llm.storage import in_blocks
from emberlake.llm.words import PLAIN, Words, whole_windows, window_hashes, words_of

#: Period -> residues whose differences give every residue.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}
LEAST_ANCHOR = 8


def cover_for(window: int) -> tuple[int, list[int]]:
    """The longest period that leaves anchors of ``LEAST_ANCHOR`` words or more (or period 1)."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= LEAST_ANCHOR)
    return period, COVERS[period]


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all texts."""
    period, cover = cover_for(window)
    width = window - period + 1
    places = whole_windows(words, width)
    places = places[np.isin(words.places()[places] % period, cover)]
    return places, window_hashes(words.hashes, width)[places]


def _in_order(block: pa.Table, key: str, text: str) -> pa.Table:
    return block.take(pc.sort_indices(block, [(key, "ascending"), (text, "ascending")]))


def _asks(block: int, values: np.ndarray, shards: int) -> pa.Table:
    """Distinct values of a block, dealt to the shards that compare them between blocks."""
    values = np.unique(values)
    shard = (values % np.uint64(shards)).astype(np.int32)
    parts = [values[shard == s].tobytes() for s in range(shards)]
    return pa.table({
        "block": pa.array([block] * shards, pa.int32()), "shard": pa.array(range(shards), pa.int32()),
        "found": pa.array(parts, pa.binary()),
    })


_ASKS = "block int, shard int, found binary"


def _shared(asks: DataFrame, earlier: bool) -> DataFrame:
    """Per block the values that other blocks hold too; with ``earlier`` only lower blocks count."""

    def compare(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("block")
        lists = [np.frombuffer(v, np.uint64) for v in shard["found"].to_pylist()]
        values, owner = np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(v) for v in lists])
        order = np.argsort(values, kind="stable")  # equal values stay in block order
        ranked = values[order]
        again = np.zeros(len(values), bool)
        again[1:] = ranked[1:] == ranked[:-1]
        if not earlier:
            again[:-1] |= again[1:]
        hit = np.zeros(len(values), bool)
        hit[order] = again
        return pa.table({
            "block": shard["block"],
            "shared": pa.array([values[hit & (owner == k)].tobytes() for k in range(len(lists))], pa.binary()),
        })

    return asks.groupBy("shard").applyInArrow(compare, "block int, shared binary")


def _answer(answers: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(answers["shared"].to_pylist()), np.uint64))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _repeats(values: np.ndarray, later_only: bool) -> np.ndarray:
    """Which entries have an equal one before them, or anywhere."""
    order = np.argsort(values, kind="stable")
    again = np.zeros(len(values), bool)
    again[1:] = values[order][1:] == values[order][:-1]
    if not later_only:
        again[:-1] |= again[1:]
    out = np.zeros(len(values), bool)
    out[order] = again
    return out


def _covered(places: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Marks all of [place - before, place + after) for each place."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.maximum(places - before, 0), 1)
    np.add.at(change, np.minimum(places + after, n), -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if it lies in a run of ``window`` words that also starts
    earlier: in a row with a smaller key, or earlier in the same text.  Windows
    are judged on the texts as given.  Words are runs without ASCII white
    space; ``kept_text`` joins the kept ones by single spaces.  Null keys come
    last, rows of equal key are ordered by text, and null texts have no words.
    Columns of ``docs`` named like the added ones, or ``block``, are replaced.
    """
    added = ["n_words", "n_removed", "kept_text"]
    docs = docs.drop(*added, "block")
    blocks = in_blocks(docs, F.col(key).asc_nulls_last(), F.xxhash64(text))
    columns = docs.columns
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask_anchors(block: pa.Table) -> pa.Table:
        _, values = anchors(words_of(block[text], PLAIN), window)
        return _asks(block["block"][0].as_py(), values, shards)

    def ask_windows(block: pa.Table, answers: pa.Table) -> pa.Table:
        words = words_of(block[text], PLAIN)
        places, values = anchors(words, window)
        places = places[_among(values, _answer(answers)) | _repeats(values, later_only=False)]
        starts = whole_windows(words, window)
        near = _covered(places, cover_for(window)[0] - 1, 1, len(words.hashes))
        starts = starts[near[starts]]
        return _asks(block["block"][0].as_py() if len(block) else -1, window_hashes(words.hashes, window)[starts], shards)

    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = _in_order(block, key, text)
        words = words_of(block[text], PLAIN)
        starts = whole_windows(words, window)
        values = window_hashes(words.hashes, window)[starts]
        starts = starts[_among(values, _answer(answers)) | _repeats(values, later_only=True)]
        gone = _covered(starts, 0, window, len(words.hashes))
        total = np.append(0, np.cumsum(gone))
        removed = total[words.offsets[1:]] - total[words.offsets[:-1]]
        kept = []
        for row, value in enumerate(block[text].cast(pa.large_binary()).to_pylist()):
            found = (value or b"").split()
            if removed[row]:
                found = compress(found, ~gone[words.offsets[row] : words.offsets[row + 1]])
            kept.append(b" ".join(found))
        out = block.select(columns)
        out = out.append_column(added[0], pa.array(words.counts(), pa.int64()))
        out = out.append_column(added[1], pa.array(removed, pa.int64()))
        return out.append_column(added[2], pa.array(kept, pa.binary()).cast(pa.string()))

    by_block = blocks.groupBy("block")
    repeated = _shared(blocks.select("block", text).groupBy("block").applyInArrow(ask_anchors, _ASKS), earlier=False)
    windows = (
        blocks.select("block", text).groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(ask_windows, _ASKS)
    )
    before = _shared(windows, earlier=True)
    schema = docs.select(*columns).schema.add(added[0], "long").add(added[1], "long").add(added[2], "string")
    return by_block.cogroup(before.groupBy("block")).applyInArrow(remove, schema)
