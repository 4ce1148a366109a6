"""Exact largest inner products among vectors of whole numbers.

Vectors stand in blocks by descending length.  The longest ones are met first
and give every query a score that its answers must reach.  A block whose
longest vector cannot reach it is never joined.  In the others, vectors and
queries are rotated so that most of their length lies in the first components;
partial sums over these, plus the product of the lengths that remain
(Cauchy-Schwarz), bound each score, and vectors that no query can still want
are left out early.  What remains is scored in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from emberlake.llm.storage import stored

VECTOR_BLOCK = 4096
QUERY_BLOCK = 1024
#: A block takes megabytes, so few are read at a time.
BLOCKS_PER_FILE = 8
#: Rounding of rotated sums, as a share of the product of two lengths.
ROUNDING = 1e-9
_LONG = np.iinfo(np.int64)


def whole_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products without rounding; those beyond 64 bits stop at their limits."""
    top = lambda x: max(float(x.max(initial=0)), -float(x.min(initial=0)))
    most = top(vectors) * top(query) * len(query)
    if most < 2.0**62:
        return vectors @ query
    exact = vectors.astype(object) @ query.astype(object)
    return np.array([min(max(x, _LONG.min), _LONG.max) for x in exact], np.int64)


def rotation_of(vectors: np.ndarray) -> np.ndarray:
    """Right singular vectors, those with the largest singular values first."""
    found = vectors.astype(np.float64)
    return np.linalg.eigh(found.T @ found)[1][:, ::-1]


class Nearest:
    """The best ``k`` (score, key) of each of a block's queries so far."""

    def __init__(self, rows: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.rows, self.queries, self.k = rows, queries, k
        self.turned = queries @ rotation
        self.lengths = np.sqrt((self.turned**2).sum(axis=1))
        self.scores = [np.zeros(0, np.int64)] * len(rows)
        self.keys = [np.zeros(0, np.int64)] * len(rows)
        self.floor = np.full(len(rows), -np.inf)

    def meet(self, rows: np.ndarray, keys: np.ndarray, vectors: np.ndarray, rotation: np.ndarray) -> None:
        """Look at a block of vectors, the longest first."""
        turned = vectors @ rotation
        lengths = np.sqrt((turned**2).sum(axis=1))
        left, about, dim = np.arange(len(rows)), np.zeros((len(self.rows), len(rows))), turned.shape[1]
        slack = lambda v: ROUNDING * self.lengths[:, None] * v
        cuts = sorted({0, dim // 4, dim // 2, dim})
        for at, to in zip(cuts, [*cuts[1:], dim]):
            # What the components from ``at`` on can add at most.
            rest = np.sqrt((self.turned[:, at:] ** 2).sum(axis=1))[:, None] * np.sqrt((turned[left, at:] ** 2).sum(axis=1))
            wanted = about + rest + slack(lengths[left]) >= self.floor[:, None]
            some = wanted.any(axis=0)
            left, about = left[some], about[:, some]
            if to > at:
                about = about + self.turned[:, at:to] @ turned[left, at:to].T
        wanted = about + slack(lengths[left]) >= self.floor[:, None]
        for q in np.flatnonzero(wanted.any(axis=1)):
            near = left[wanted[q]]
            near = near[rows[near] != self.rows[q]]
            self._add(q, whole_scores(vectors[near], self.queries[q]), keys[near])

    def _add(self, q: int, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.append(self.scores[q], scores), np.append(self.keys[q], keys)
        best = np.lexsort((keys, ~scores))[: self.k]  # ~x orders downwards and cannot overflow
        self.scores[q], self.keys[q] = scores[best], keys[best]
        if len(best) == self.k:
            self.floor[q] = float(scores[best[-1]]) * (1 - np.sign(float(scores[best[-1]])) * 1e-15)

    def answers(self, query_keys: np.ndarray, key: str) -> pa.RecordBatch:
        counts = [len(s) for s in self.scores]
        join = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.rows, counts)), pa.array(np.repeat(query_keys, counts)), join(self.keys), join(self.scores)],
            ["query_row", "query_id", key, "score"],
        )


def _packed(rows: DataFrame, most: int) -> DataFrame:
    """Blocks of up to ``most`` vectors of one size, in the order of ``rows``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            bounds, values = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy()
            for row, key, first, last in zip(*(batch.column(c).to_pylist() for c in (0, 1)), bounds, bounds[1:]):
                group = held.setdefault(last - first, [])
                group.append((row, key, values[first:last]))
                if len(group) == most:
                    yield block(group)
                    group.clear()
        yield from (block(group) for group in held.values() if group)

    def block(group: list) -> pa.RecordBatch:
        rows, keys, vectors = (np.array(x, np.int64) for x in zip(*group))
        return pa.RecordBatch.from_arrays(
            [pa.array([len(rows)], pa.int32()), pa.array([vectors.shape[1]], pa.int32()),
             pa.array([float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1)).max())]),
             *(pa.array([x.tobytes()], pa.binary()) for x in (rows, keys, vectors))],
            ["n", "dim", "longest", "rows", "keys", "vectors"],
        )

    return rows.mapInArrow(pack, "n int, dim int, longest double, rows binary, keys binary, vectors binary")


def _opened(rows: bytes, keys: bytes, vectors: bytes, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.frombuffer(rows, np.int64)
    return rows, np.frombuffer(keys, np.int64), np.frombuffer(vectors, np.int64).reshape(len(rows), dim)


def largest_products(vectors: DataFrame, asks: Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``asks`` holds.

    ``vector`` is an array of whole numbers.  Returns (query_id, rank from 1,
    ``key``, score, query_row), ties going to the smaller key.  Every row but
    the query's own may answer, so rows that repeat a key or a vector answer
    each other, and ``query_row`` tells queries of one key apart.  Rows whose
    key, vector or any component is null take no part; vectors meet only
    vectors of their own size.  Other columns are left out.
    """
    spark = vectors.sparkSession
    v = F.col(vector).cast("array<long>")
    rows = stored(
        vectors.select(F.col(key).cast("long").alias("key"), v.alias("v"), F.coalesce(asks, F.lit(False)).alias("asks"))
        .filter(F.col("key").isNotNull() & F.forall("v", lambda x: x.isNotNull()))
        .withColumn("row", F.monotonically_increasing_id()),
        "whole-vectors",
    )
    length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    by_length = [F.desc("length"), F.col("row")]
    ranged = rows.withColumn("length", length).repartitionByRange(*by_length).sortWithinPartitions(*by_length)
    blocks = stored(_packed(ranged.select("row", "key", "v"), VECTOR_BLOCK), "length-blocks", BLOCKS_PER_FILE)
    asked = _packed(rows.filter("asks").select("row", "key", "v"), QUERY_BLOCK)

    # The block of the longest vectors of each size: one block a size, whatever the number of rows.
    first = blocks.groupBy("dim").agg(F.max_by(F.struct("rows", "keys", "vectors"), F.struct("longest", "n")).alias("head"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the rotation, each query's floor, and the length that a vector needs to matter to any query."""
        for row in (r for batch in batches for k_ in range(batch.num_rows) for r in batch.slice(k_, 1).to_pylist()):
            head_rows, head_keys, head = _opened(**row["head"], dim=row["dim"])
            ids, _, queries = _opened(row["rows"], row["keys"], row["vectors"], row["dim"])
            rotation = rotation_of(head)
            near = Nearest(ids, queries, rotation, k)
            near.meet(head_rows, head_keys, head, rotation)
            reach = near.floor / np.maximum(near.lengths, 1e-300) * (1 - ROUNDING)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["dim"]], pa.int32()), *(pa.array([row[c]], pa.binary()) for c in ("rows", "keys", "vectors")),
                 *(pa.array([x.tobytes()], pa.binary()) for x in (np.ascontiguousarray(rotation), near.floor)),
                 pa.array([float(reach.min())]), pa.array([row["n"]], pa.int32())],
                ["dim", "q_rows", "q_keys", "q_vectors", "rotation", "floor", "reach", "q_n"],
            )

    asked = stored(asked.join(F.broadcast(first), "dim").mapInArrow(
        prepare, "dim int, q_rows binary, q_keys binary, q_vectors binary, rotation binary, floor binary, reach double, q_n int"
    ), "length-queries", BLOCKS_PER_FILE)

    # A grid of tasks: every query block meets every vector block in one cell of it.
    # The blocks are repeated along the grid, far beyond the size of their files, so they are never broadcast.
    cells = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sums = asked.agg(F.sum("q_n"), F.count("*")).first() + blocks.agg(F.sum("n"), F.count("*")).first()
    n_asked, asked_blocks, n_rows, row_blocks = (x or 0 for x in sums)
    across = min(max(1, round((cells * n_asked / max(n_rows, 1)) ** 0.5)), max(asked_blocks, 1))
    down = min(max(1, cells // across), max(row_blocks, 1))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tiles = (
        asked.withColumn("a", F.pmod(F.xxhash64("q_rows"), F.lit(across)).cast("int")).withColumn("d", every(down))
        .join(blocks.withColumn("d", F.pmod(F.xxhash64("rows"), F.lit(down)).cast("int")).withColumn("a", every(across)).hint("merge"),
              ["dim", "a", "d"])
        .filter(F.col("longest") >= F.col("reach"))
        .select("q_rows", "q_keys", "q_vectors", "rotation", "floor", "dim", "rows", "keys", "vectors")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, last, last_keys = None, None, None
        for row in (r for batch in batches for k_ in range(batch.num_rows) for r in batch.slice(k_, 1).to_pylist()):
            dim = row["dim"]
            if row["q_rows"] != last:
                if near:
                    yield near.answers(last_keys, key)
                ids, last_keys, queries = _opened(row["q_rows"], row["q_keys"], row["q_vectors"], dim)
                rotation, last = np.frombuffer(row["rotation"]).reshape(dim, dim), row["q_rows"]
                near = Nearest(ids, queries, rotation, k)
                near.floor = np.frombuffer(row["floor"]).copy()
            near.meet(*_opened(row["rows"], row["keys"], row["vectors"], dim), rotation)
        if near:
            yield near.answers(last_keys, key)

    found = tiles.mapInArrow(search, f"query_row long, query_id long, `{key}` long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", key, "score", "query_row"
    )
