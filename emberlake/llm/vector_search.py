"""Exact nearest neighbours by inner product, in blocks of rounded vectors.

Vectors are packed into blocks.  Every query block meets every vector block
once; the product of their 8-bit roundings gives each score up to a known
error.  Only pairs that this error leaves in reach of the nearest ``k`` are
computed again from the original components, and heaps merge the blocks'
answers for each query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from emberlake.llm.storage import stored

VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024
#: So many queries are multiplied with a vector block at once.
TOGETHER = 64


def _packed(rows: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of ``block_rows`` vectors of one size at most, from columns row, key and v."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for row, key, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                values = vector.values.to_numpy(zero_copy_only=False)
                group = held.setdefault(len(values), [])
                group.append((row, key, values))
                if len(group) == block_rows:
                    yield block(group)
                    group.clear()
        yield from (block(group) for group in held.values() if group)

    def block(group: list) -> pa.RecordBatch:
        rows, keys, vectors = zip(*group)
        packed = np.array(rows, np.int64), np.array(keys, np.int64), np.stack(vectors).astype(np.float64)
        return pa.RecordBatch.from_arrays(
            [*(pa.array([x.tobytes()], pa.binary()) for x in packed), pa.array([len(vectors[0])], pa.int32())],
            ["rows", "keys", "vectors", "dim"],
        )

    return rows.select("row", "key", "v").mapInArrow(pack, "rows binary, keys binary, vectors binary, dim int")


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values (as float32, for the fast product), each vector's step, and its length."""
    step = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / step[:, None]).astype(np.int8)
    # Sums of up to 1,040 products of 8-bit values are exact in float32.
    kind = np.float32 if vectors.shape[1] <= 1040 else np.float64
    return whole.astype(kind), step, np.sqrt((vectors**2).sum(axis=1))


def nearest_in_tile(asked, queries, rows, keys, vectors, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query its ``k`` nearest of ``vectors`` other than its own row: their keys and scores."""
    (q8, q_step, q_len), (v8, v_step, _) = _rounded(queries), _rounded(vectors)
    half = np.sqrt(vectors.shape[1]) / 2
    v8_len = np.sqrt((v8.astype(np.float64) ** 2).sum(axis=1)) * v_step
    for i in range(len(queries)):
        if i % TOGETHER == 0:
            products = q8[i : i + TOGETHER] @ v8.T
        about = products[i % TOGETHER].astype(np.float64) * v_step * q_step[i]
        # |q.v - q'.v'| <= |q||v - v'| + |q - q'||v'|, and rounding moves a vector by half a step a component.
        error = (q_len[i] * v_step * half + q_step[i] * half * v8_len) * (1 + 1e-6) + 1e-300
        other = rows != asked[i]
        low = (about - error)[other]
        floor = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
        near = np.flatnonzero(other & (about + error >= floor))
        scores = (vectors[near] * queries[i]).sum(axis=1)
        best = np.lexsort((keys[near], -scores))[:k]
        yield keys[near][best], scores[best]


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``asks`` holds.

    Returns (query_id, rank from 1, ``key``, score, query_row), ties going to
    the smaller key.  Every row but the query's own may answer, so rows that
    repeat a key or a vector answer each other, and ``query_row`` tells queries
    of one key apart.  Rows whose key or vector is null, whose vector is empty
    or all zero, or that hold a null or non-finite component take no part, and
    vectors meet only vectors of their own size.  Other columns are left out.
    """
    v = F.col("v")
    sound = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(v, lambda x: x != 0)
    rows = stored(
        vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("v"),
                       F.coalesce(asks, F.lit(False)).alias("asks"))
        .filter(F.col("key").isNotNull() & sound)
        .withColumn("row", F.monotonically_increasing_id()),
        "vectors",
    )
    blocks = stored(_packed(rows, VECTOR_BLOCK), "vector-blocks")
    asked = stored(_packed(rows.filter("asks"), QUERY_BLOCK), "query-blocks")
    # Deal the vector blocks over the tasks; each task sees all query blocks in turn.
    parts = max(1, min(blocks.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    blocks = blocks.withColumn("part", F.pmod(F.xxhash64("rows"), F.lit(parts)))
    asked = asked.select(
        *(F.col(c).alias(f"q_{c}") for c in ("rows", "keys", "vectors")), "dim",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            ids = {c: np.frombuffer(tile[c], np.int64) for c in ("q_rows", "q_keys", "rows", "keys")}
            queries, others = (np.frombuffer(tile[c]).reshape(-1, tile["dim"]) for c in ("q_vectors", "vectors"))
            found = list(nearest_in_tile(ids["q_rows"], queries, ids["rows"], ids["keys"], others, k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids["q_rows"]), pa.array(ids["q_keys"]), pa.array([f[0] for f in found], pa.list_(pa.int64())),
                 pa.array([f[1] for f in found], pa.list_(pa.float64()))],
                ["query_row", "query_id", "keys", "scores"],
            )

    tiles = asked.join(blocks, ["dim", "part"]).select("q_rows", "q_keys", "q_vectors", "rows", "keys", "vectors", "dim")
    partial = tiles.mapInArrow(search, "query_row long, query_id long, keys array<long>, scores array<double>")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's answers from all blocks, which stand together, as one list."""
        answers = (row for batch in batches for row in batch.to_pylist())
        for (row, query), parts in groupby(answers, lambda r: (r["query_row"], r["query_id"])):
            best = list(islice(heapq.merge(*(zip((-x for x in p["scores"]), p["keys"]) for p in parts)), k))
            n = len(best)
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * n, pa.int64()), pa.array(range(1, n + 1), pa.int32()), pa.array([i for _, i in best], pa.int64()),
                 pa.array([-s for s, _ in best], pa.float64()), pa.array([row] * n, pa.int64())],
                ["query_id", "rank", key, "score", "query_row"],
            )

    return partial.repartition("query_row").sortWithinPartitions("query_row").mapInArrow(
        merge, f"query_id long, rank int, `{key}` long, score double, query_row long"
    )
