"""Vehicle segments do not depend on how the input is packed into files."""

from emberlake.operators import models as M


def test_segments_are_fitted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(M, "ROWS_PER_TASK", 50)
    fitted, build = [], M.segment_pipeline

    class Watched:
        def __init__(self, *args):
            self.pipeline = build(*args)

        def fit(self, rows):
            fitted.append(rows.rdd.getNumPartitions())
            return self.pipeline.fit(rows)

    monkeypatch.setattr(M, "segment_pipeline", Watched)
    # Two kinds of vehicles, made up for the test, in one input partition.
    rows = spark.range(0, 400, 1, 1).selectExpr("id", *[f"id % 2 * 10 + id % 3 / 10 AS {c}" for c in M.SEGMENT_FEATURES])
    found = M.segment_vehicles(rows, k=2)[1].collect()
    assert fitted == [8] and len(found) == 400
    assert len({(r["id"] % 2, r["segment"]) for r in found}) == 2
