"""Near-duplicate texts from bottom-k sketches.

A text is the set of its word shingles.  One hash function orders all
shingles, and a text's sketch holds its ``k`` smallest hashes.  Inverted lists
of sketch values bring together texts that may overlap enough, sketches of
their unions estimate the similarity, and full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from emberlake.llm.components import connected_components
from emberlake.llm.storage import stored
from emberlake.llm.words import LOWER, Words, mix, small_slices, window_hashes, words_of

SKETCH = 64


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.  A text with
    fewer than ``width`` words is one shingle, a text without words none."""
    windows = window_hashes(words.hashes, width)
    for first, last in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if last - first >= width:
            yield np.unique(windows[first : last - width + 1])
        elif last > first:
            yield window_hashes(words.hashes[first:last], last - first)
        else:
            yield np.zeros(0, np.uint64)


def set_id(found: np.ndarray) -> bytes:
    """A 128-bit hash of a whole shingle set."""
    return np.array([mix(found ^ np.uint64(salt)).sum(dtype=np.uint64) for salt in (0x5BD1E995, 0xC2B2AE35)], np.uint64).tobytes()


def sketch_texts(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """(key, n_shingles, set_id, sketch) of every row; equal sets have equal 128-bit ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in small_slices(whole, 1)):
            sizes, ids, sketches = [], [], []
            for found in shingle_sets(words_of(batch.column(1), LOWER), width):
                sizes.append(len(found))
                ids.append(set_id(found))
                sketches.append(found[:SKETCH].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                ["key", "n_shingles", "set_id", "sketch"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, n_shingles long, set_id binary, sketch array<long>")


def least_overlap(n: Column, similarity: float) -> Column:
    """How many sketch values two sets of the given similarity share, one having ``n`` shingles.

    A set so small that both sketches hold whole sets gives an exact bound.
    Otherwise the overlap is a sum of ``SKETCH`` draws at the similarity, and
    the bound lies six standard deviations below its mean.
    """
    spread = 6 * (SKETCH * similarity * (1 - similarity)) ** 0.5
    return F.when(n <= int(SKETCH * similarity), F.ceil(n * similarity - 1e-9)).otherwise(
        F.lit(max(1, int(SKETCH * similarity - spread))))


def inverted_lists(sets: DataFrame, similarity: float) -> DataFrame:
    """(value, node, n, shared): the list entries that candidates must share.

    Two sketches that share at least ``o`` of ``s`` values share one of the
    ``s - o + 1`` rarest of each, so only those are listed.  Values found in a
    single sketch are the rarest and bring nobody together, so they are
    counted but not listed.
    """
    entries = sets.select("node", F.col("n_shingles").alias("n"), F.explode("sketch").alias("value"))
    listed = entries.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    by_node = Window.partitionBy("node")
    held = F.least(F.col("n"), F.lit(SKETCH))
    return (
        entries.join(listed, "value")
        .withColumn("shared", F.count("*").over(by_node))
        .withColumn("nth", F.row_number().over(by_node.orderBy("length", "value")))
        .filter(held - F.col("shared") + F.col("nth") <= held - least_overlap(F.col("n"), similarity) + 1)
        .select("value", "node", "n", "shared")
    )


def _sets_of(values: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(v, np.uint64) for v in values.to_pylist()]


def _similar(a: int, b: int, both: int, similarity: float) -> bool:
    return both >= similarity * (a + b - both) * (1 - 1e-12)


def may_be_similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the sketch of the union of two sets leaves the given similarity possible.

    The smallest ``SKETCH`` values of the union are a random draw from it, so
    the share of them in both sets estimates the similarity.  Sets eight
    standard deviations short of it are ruled out; if the sketch holds the
    whole union, the share is exact.
    """
    both = np.sort(np.concatenate([a[:SKETCH], b[:SKETCH]]))
    first = np.append(True, both[1:] != both[:-1])
    starts = np.flatnonzero(first)[: SKETCH + 1]
    size = min(len(starts), SKETCH)
    end = starts[SKETCH] if len(starts) > SKETCH else len(both)
    return end - size >= size * similarity - 8 * (size * similarity * (1 - similarity)) ** 0.5


def links_to_pivot(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Whether each row's set is similar to its pivot's set, as ``linked``: exact where sketches leave it possible."""
    for batch in batches:
        linked, last, pivot = [], None, None
        for mine, other in zip(_sets_of(batch.column(2)), batch.column(3).to_pylist()):
            if other is not last:
                last, pivot = other, np.frombuffer(other, np.uint64)
            least = similarity * max(len(mine), len(pivot)) * (1 - 1e-12)
            possible = min(len(mine), len(pivot)) >= least and may_be_similar(mine, pivot, similarity)
            both = np.isin(mine, pivot, assume_unique=True).sum() if possible else 0
            linked.append(_similar(len(mine), len(pivot), int(both), similarity))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], ["pivot", "node", "linked"])


def links_in_tile(tile: pa.Table, similarity: float) -> pa.Table:
    """A spanning forest of the links between the sets of one tile, found by
    exact intersection sizes of all its sets at once.  Rows may come in any order."""
    tile = tile.sort_by("node")
    nodes, sets = tile["node"].to_numpy(), _sets_of(tile["shingles"].combine_chunks())
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = np.flatnonzero(np.bincount(column) > 1)
    place = np.full(len(values), -1)
    place[common] = np.arange(len(common))
    column, both = place[column], np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(common), 4096):
        part = (column >= at) & (column < at + 4096)
        holds = np.zeros((len(sets), min(4096, len(common) - at)), np.float32)
        holds[row[part], column[part] - at] = 1
        both += holds @ holds.T
    near = both >= similarity * (sizes[:, None] + sizes[None, :] - both) * (1 - 1e-12)
    root = np.full(len(sets), -1)
    a, b = [], []
    for start in range(len(sets)):
        if root[start] >= 0:
            continue
        root[start], wave = start, [start]
        while wave:
            at = wave.pop()
            for to in np.flatnonzero(near[at] & (root < 0)).tolist():
                root[to] = start
                wave.append(to)
                a.append(nodes[at])
                b.append(nodes[to])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def group_links(stars: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar sets sharing a star.

    ``stars`` has (pivot, node).  First every node meets its pivot.  Nodes
    linked to one pivot are connected already, so only the others meet the
    rest of their star, in tiles of bounded size: no pair of nodes is ever a row.
    """
    of_pivot = shingles.select(F.col("node").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    met = (
        stars.filter("pivot <> node").join(shingles, "node").join(of_pivot, "pivot")
        .select("pivot", "node", "shingles", "pivot_shingles")
        .mapInArrow(lambda b: links_to_pivot(b, similarity), "pivot long, node long, linked boolean")
    )
    met = stored(met, "pivot-links")
    # Blocks of about 256 nodes, the linked ones apart from the others; a tile is two blocks.
    counts = met.groupBy("pivot", "linked").agg(F.ceil(F.count("*") / 256).alias("blocks"))
    blocks = counts.groupBy("pivot").agg(
        F.coalesce(F.max(F.when(F.col("linked"), F.col("blocks"))), F.lit(0)).alias("near"),
        F.max(F.when(~F.col("linked"), F.col("blocks"))).alias("far"),
    ).filter("far is not null and (near > 0 or far > 0)")
    own = F.pmod(F.xxhash64("node"), F.when(F.col("linked"), F.col("near")).otherwise(F.col("far")))
    far_blocks = F.sequence(F.lit(0).cast("long"), F.col("far") - 1)
    near_blocks = F.when(F.col("near") > 0, F.sequence(F.lit(-1).cast("long"), -F.col("near"))).otherwise(F.array().cast("array<long>"))
    tiles = (
        met.join(blocks, "pivot").withColumn("own", F.when(F.col("linked"), -own - 1).otherwise(own))
        .withColumn("other", F.explode(F.when(F.col("linked"), far_blocks).otherwise(F.concat(far_blocks, near_blocks))))
        .select("pivot", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    inside = (
        tiles.join(shingles, "node").groupBy("pivot", "low", "high")
        .applyInArrow(lambda t: links_in_tile(t, similarity), "a long, b long")
    )
    return met.filter("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b")).union(inside)


def near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group the rows of ``docs`` whose shingle sets are similar, directly or in a chain.

    Words are runs without ASCII white space, A-Z in lower case; two texts are
    linked if their sets' Jaccard similarity reaches ``similarity``.  Returns,
    per row, the key, ``n_shingles``, ``component_id`` (the smallest key in the
    group), ``kept`` (the row has that key) and ``set_id``, the same for equal
    sets.  Texts without words, null ones too, are linked with nothing.
    """
    # A row's reference finds its text again, also among the texts of a repeated key or of none.
    ref = F.xxhash64(key, text)
    rows = docs.select(F.struct(F.col(key).alias("key"), ref.alias("ref")).alias("id"), text)
    sketches = stored(sketch_texts(rows, width, "id", text), "sketches")
    sets = stored(
        sketches.filter("n_shingles > 0").groupBy("set_id")
        .agg(F.min("key.key").alias("least_key"), F.min("key.ref").alias("ref"),
             F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()),
        "sets",
    )
    lists = stored(inverted_lists(sets, similarity), "lists")
    pivots = lists.groupBy("value").agg(F.max(F.struct("shared", "node")).alias("top"))
    stars = stored(
        lists.join(pivots, "value").select(F.col("top.node").alias("pivot"), "node").distinct(), "stars"
    )
    stars = stars.join(stars.filter("pivot <> node").select("pivot").distinct(), "pivot", "left_semi")
    wanted = stars.select("node").distinct().join(sets, "node").select("node", "ref", "set_id")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in small_slices(whole, 1)):
            found = shingle_sets(words_of(batch.column(1), LOWER), width)
            # Should two references clash, the other row's text is left out.
            right = [s.tobytes() if set_id(s) == own else None for s, own in zip(found, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(right, pa.binary())], ["node", "shingles"]).filter(
                pa.array([s is not None for s in right], pa.bool_()))

    texts = docs.select(ref.alias("ref"), text).join(wanted, "ref").select("node", text, "set_id")
    shingles = stored(texts.mapInArrow(full_sets, "node long, shingles binary"), "shingles")
    grouped = connected_components(group_links(stars, shingles, similarity))
    least = sets.join(grouped, "node").select("set_id", "component", "least_key")
    smallest = least.groupBy("component").agg(F.min("least_key").alias("component_key"))
    named = sets.select("set_id", "least_key").join(
        least.join(smallest, "component").select("set_id", "component_key"), "set_id", "left"
    ).select("set_id", F.coalesce("component_key", "least_key").alias("component_key"))
    found = sketches.select("key.key", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_key")).otherwise(F.col("key"))
    return found.select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"), "set_id",
    )
