"""Plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed before later filters run.

    A filter on a derived column is normally rewritten into the expressions
    that derive it and pushed down, which for deep expressions (regular
    expressions, JSON parsing) repeats them many times per row.  Emitting the
    row through a generator keeps the derived columns as computed values: a
    filter on generator output cannot be pushed below it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
