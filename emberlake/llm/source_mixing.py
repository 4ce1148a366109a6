"""Mix sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue.  A document's virtual
finish time is the number of words its source has sent up to and including
it, divided by the source's target.  Taking all documents in order of finish
time until the total budget is spent gives every source its share; a source
whose target exceeds its size goes through its queue again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from emberlake.llm.storage import stored

MOST_COPIES = 3
_QUEUE_CELLS = 1 << 12
_TIME_CELLS = 1 << 12


def word_count(text: str) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the rows of ``sources`` (source, ...) weights in turn, by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): shares of the summed
    sizes by weight, none above ``MOST_COPIES`` times its source's size, the
    excess going to the others by weight."""
    cap = F.col("source_size") * F.lit(float(MOST_COPIES))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # With the k smallest sources at their caps, the rest get ``left / weight_left`` a unit of
    # weight; this level is highest where exactly the sources that need a cap have it.
    return (
        sources.withColumn("level", left / weight_left)
        .withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(whole)))
        .drop("level")
    )


def mix_sources(docs: DataFrame, sources: DataFrame, size: str = "size", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    ``docs`` has a ``source`` and a number of words in ``size``; ``sources``
    is the result of :func:`source_targets`.  A row is taken 0 to
    ``MOST_COPIES`` times.  The order in a queue depends on ``seed``, the key
    and the size only, so reruns agree.  Rows without words are never taken.
    Columns of ``docs`` named like the added ones are replaced.
    """
    added = ["source_size", "target", "copies"]
    docs = docs.drop(*added)
    # Each source's queue is cut into cells of the shuffled order, so that no task sorts a whole source.
    shuffled = F.xxhash64(F.lit(seed), F.col(key), F.col(size))
    queue = docs.withColumns({"_place": shuffled, "_cell": F.shiftrightunsigned(shuffled, 52).cast("int")})
    in_order = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        queue.groupBy("source", "_cell").agg(F.sum(size).alias("_in_cell"))
        .withColumn("_before", F.coalesce(F.sum("_in_cell").over(in_order), F.lit(0)))
        .join(sources.select(F.col("source").alias("_source"), *added[:2]), F.col("source").eqNullSafe(F.col("_source")))
        .select("_source", F.col("_cell").alias("_at"), "_before", *added[:2])
    )
    in_cell = Window.partitionBy("source", "_cell").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    sent = (
        queue.withColumn("_sent", F.sum(size).over(in_cell))
        .join(cells, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_at")))
        .withColumn("_sent", F.col("_sent") + F.col("_before"))
    )
    times = [((F.col("_sent") + F.col("source_size") * n) / F.col("target")).alias("time") for n in range(MOST_COPIES)]

    # Range-sort by finish time: whole cells of time first, then the one cell in which the budget ends.
    slots = stored(
        sent.filter((F.col(size) > 0) & (F.col("target") > 0))
        .select(F.col(size).alias("words"), "_place", F.explode(F.array(*times)).alias("time"))
        .withColumn("time_cell", F.least(F.floor(F.col("time") * _TIME_CELLS), F.lit(2 * _TIME_CELLS))),
        "mix-times",
    )
    budget = sources.agg(F.sum("target")).first()[0] or 0.0
    spent, last = 0, None
    for cell, words in slots.groupBy("time_cell").agg(F.sum("words")).orderBy("time_cell").collect():
        if spent + words > budget + 0.5:
            last = cell
            break
        spent += words
    if last is None:
        taken = [F.lit(1)] * MOST_COPIES
    else:
        running = Window.orderBy("time", "_place").rowsBetween(Window.unboundedPreceding, 0)
        cut = (
            slots.filter(F.col("time_cell") == last)
            .withColumn("spent", F.sum("words").over(running))
            .filter(F.col("spent") + spent <= budget + 0.5)
            .agg(F.max(F.struct("time", "_place")).alias("cut")).first()["cut"]
        )
        limit = F.struct(F.lit(cut["time"]), F.lit(cut["_place"])) if cut else F.struct(F.lit(last / _TIME_CELLS), F.lit(-(1 << 63)))
        taken = [(F.struct(t, F.col("_place")) <= limit).cast("int") for t in times]
    copies = F.when((F.col(size) > 0) & (F.col("target") > 0), sum(taken[1:], taken[0])).otherwise(0)
    return sent.withColumn("copies", copies.cast("int")).select(*docs.columns, *added)
