"""Sharding on a consistent-hash ring with bounded loads.

Every shard owns many places (virtual nodes) on a ring; a row belongs to the
next place clockwise from its key's hash.  A shard takes no more rows than its
bound, and rows beyond it continue clockwise to the next shard with room.
With bounds that add up to the number of rows, all shards end equally full,
and only rows of overfull shards ever leave their own shard.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from emberlake.llm.storage import stored

RING_CELLS = 1 << 16
VIRTUAL_NODES = 64


def ring_arcs(shards: int) -> list[tuple[int, int, int]]:
    """The ring cut at its virtual nodes: (first cell, last cell, owning shard)."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for k in range(VIRTUAL_NODES):
            nodes.setdefault(zlib.crc32(f"shard {shard} node {k}".encode()) % RING_CELLS, shard)
    ends = sorted(nodes)
    arcs = [(before + 1, end, nodes[end]) for before, end in zip([-1, *ends], ends)]
    if ends[-1] < RING_CELLS - 1:  # past the last node the ring closes at the first
        arcs.append((ends[-1] + 1, RING_CELLS - 1, nodes[ends[0]]))
    return arcs


def place_loads(owners: list[int], loads: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Share out the rows of every arc under equal bounds.

    Returns pieces (arc, first row, last row, shard, first slot): rows are
    counted from 0 within the arc, slots from 0 within the shard.
    """
    total = sum(loads)
    bound = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    pieces, over = [], []

    def put(arc: int, at: int, n: int, shard: int) -> int:
        n = min(n, bound[shard] - filled[shard])
        if n:
            pieces.append((arc, at, at + n - 1, shard, filled[shard]))
            filled[shard] += n
        return n

    for arc, (shard, load) in enumerate(zip(owners, loads)):
        kept = put(arc, 0, load, shard)
        if kept < load:
            over.append((arc, kept, load - kept))
    for arc, at, left in over:
        step = arc
        while left:
            step = (step + 1) % len(owners)
            n = put(arc, at, left, owners[step])
            at, left = at + n, left - n
    return pieces


def _table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A small table from one JSON literal, so that no Python runs on executors."""
    names = [c.split()[0] for c in columns.split(", ")]
    text = json.dumps([dict(zip(names, r)) for r in rows])
    fields = ", ".join(":".join(c.split()) for c in columns.split(", "))
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{fields}>>")))


def shard_rows(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal all rows of ``docs`` into ``shards`` shards whose row counts differ by one at most.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``
    (0 for a null text), ``shard`` and ``slot``, the row's place within its
    shard, without gaps from 0.  The ring place comes from the key alone; a
    null key falls back to the text.  Equal rows take neighbouring slots.
    """
    crc = F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("long")
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")
    ring = F.when(F.col(key).isNull(), F.xxhash64(crc, size)).otherwise(F.xxhash64(F.col(key)))
    rows = stored(
        docs.select(F.col(key), size.alias("size"), crc.alias("text_crc32"), ring.alias("ring"))
        .withColumn("cell", F.shiftrightunsigned("ring", 48).cast("int")),
        "ring-rows",
    )
    arcs = ring_arcs(shards)
    cells = _table(docs.sparkSession, [(k, a, b) for k, (a, b, _) in enumerate(arcs)], "arc int, first int, last int").select(
        "arc", F.explode(F.sequence("first", "last")).alias("cell")
    )
    before = Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counted = stored(
        rows.groupBy("cell").agg(F.count("*").alias("n")).join(cells, "cell")
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))),
        "ring-cells",
    )
    # One total for each arc: a few thousand numbers, however many rows there are.
    totals = {r["arc"]: r["n"] for r in counted.groupBy("arc").agg(F.sum("n").alias("n")).collect()}
    pieces = place_loads([owner for _, _, owner in arcs], [totals.get(k, 0) for k in range(len(arcs))], shards)
    pieces = _table(docs.sparkSession, pieces, "arc int, first long, last long, shard int, slot_from long")

    in_cell = Window.partitionBy("cell").orderBy("ring", "text_crc32", "size")
    return (
        rows.withColumn("nth", F.row_number().over(in_cell) - 1)
        .join(counted.select("cell", "arc", "before"), "cell")
        .withColumn("at", F.col("before") + F.col("nth"))
        .join(F.broadcast(pieces), "arc")
        .filter(F.col("at").between(F.col("first"), F.col("last")))
        .select(key, "size", "text_crc32", "shard", (F.col("slot_from") + F.col("at") - F.col("first")).alias("slot"))
    )
