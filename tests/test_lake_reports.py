import pytest
from pyspark.sql import functions as F

from emberlake.plans import lake_reports as L

from compare import assert_same
from conftest import data_dir

CASES = [
    ("report_by_make", L.REPORT_BY_MAKE_SQL),
    ("report_by_vehicle_class", L.REPORT_BY_VEHICLE_CLASS_SQL),
    ("report_by_fuel_type", L.REPORT_BY_FUEL_TYPE_SQL),
    ("report_by_model_year", L.REPORT_BY_MODEL_YEAR_SQL),
    ("report_by_make_and_class", L.REPORT_BY_MAKE_AND_CLASS_SQL),
    ("daily_report_by_make", L.DAILY_REPORT_BY_MAKE_SQL),
    ("report_by_make_for_dates", L.REPORT_BY_MAKE_FOR_DATES_SQL),
    ("rank_makes_by_emissions", L.RANK_MAKES_BY_EMISSIONS_SQL),
    ("group_counts", L.GROUP_COUNTS_SQL),
    ("report_rollup_make_class", L.REPORT_ROLLUP_MAKE_CLASS_SQL),
    ("fuel_mix_by_make", L.FUEL_MIX_BY_MAKE_SQL),
    ("emissions_trend_by_make_year", L.EMISSIONS_TREND_BY_MAKE_YEAR_SQL),
    ("make_rank_within_class", L.MAKE_RANK_WITHIN_CLASS_SQL),
    ("top_models_by_emissions", L.TOP_MODELS_BY_EMISSIONS_SQL),
    ("exact_co2_quantiles_by_class", L.EXACT_CO2_QUANTILES_BY_CLASS_SQL),
    ("partition_row_counts", L.PARTITION_ROW_COUNTS_SQL),
    ("distinct_vehicle_configurations", L.DISTINCT_VEHICLE_CONFIGURATIONS_SQL),
    ("dedupe_lake_records", L.DEDUPE_LAKE_RECORDS_SQL),
    ("rating_consistency_check", L.RATING_CONSISTENCY_CHECK_SQL),
    ("catalog_scan_conformed", L.CATALOG_SCAN_CONFORMED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, sf):
    root = data_dir(sf)
    assert_same(getattr(L, name)(spark, root), sql, root)


def test_report_order_and_law(spark):
    root = data_dir("odd")
    lake = spark.read.parquet(f"{root}/vehicle_fuel_data.parquet")
    rows = L.report_by_make(spark, root).collect()
    assert sum(r.total_modelos for r in rows) == lake.count()
    means = [r.emisiones_promedio for r in rows]
    present = [m for m in means if m is not None]
    assert present == sorted(present, reverse=True)
    assert all(m is None for m in means[len(present):])


def test_approx_quantiles_within_bound(spark):
    root = data_dir("sf0.01")
    approx = {r.clase_vehiculo: r for r in L.approx_co2_quantiles_by_class(spark, root).collect()}
    lake = spark.read.parquet(f"{root}/vehicle_fuel_data.parquet").where("emisiones_co2 IS NOT NULL")
    values = {}
    for r in lake.groupBy("clase_vehiculo").agg(F.sort_array(F.collect_list("emisiones_co2")).alias("v")).collect():
        values[r.clase_vehiculo] = r.v
    for cls, vals in values.items():
        n = len(vals)
        for q, got in ((0.5, approx[cls].p50), (0.9, approx[cls].p90)):
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_approx_distinct_models_within_bound(spark):
    root = data_dir("sf0.01")
    lake = spark.read.parquet(f"{root}/vehicle_fuel_data.parquet")
    exact = {r.marca: r.c for r in lake.groupBy("marca").agg(F.countDistinct("modelo").alias("c")).collect()}
    for r in L.approx_distinct_models_by_make(spark, root).collect():
        e = exact[r.marca]
        assert abs(r.models_estimate - e) <= (1 if e < 20 else 0.05 * e)


def test_sample_is_repeatable_and_bounded(spark):
    root = data_dir("sf0.01")
    a = L.sample_lake_by_make(spark, root, seed=7)
    b = L.sample_lake_by_make(spark, root, seed=7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    lake = spark.read.parquet(f"{root}/vehicle_fuel_data.parquet")
    n = {r.marca: r["count"] for r in lake.groupBy("marca").count().collect()}
    k = {r.marca: r["count"] for r in a.groupBy("marca").count().collect()}
    for make, total in n.items():
        assert abs(k.get(make, 0) - 0.01 * total) <= 4 * (0.0099 * total) ** 0.5 + 1
