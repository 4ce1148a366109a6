"""Report jobs over the landed raw zone ``vehicle_fuel_data``.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame.  The ``*_SQL`` constants state the same results
in plain SQL over a view named ``vehicle_fuel_data``; tests use them to
check the DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from emberlake.functions.payloads import typed_field, typed_number, variant_kind, with_record_fields
from emberlake.operators import reports as R
from emberlake.schema import JSON_KEYS, RECORD_COLUMNS, RECORD_FIELDS, WHOLE_RECORD
from emberlake.sources.tables import lake_records


def conform_lake(df: DataFrame) -> DataFrame:
    """Conform a discovered lake table to the record schema.

    Integers become INT (NULL outside the INT range), text and floats are
    kept, columns come in record order followed by ``processing_date``.  A
    zone discovered from stream messages names two columns by their message
    keys (with ñ); those are mapped to the record names.  Values of a column
    that mixes kinds count as delivery types them: a text field takes text
    only, a numeric field numbers only.
    """
    if WHOLE_RECORD in df.columns:
        return with_record_fields(df, WHOLE_RECORD).select(
            *RECORD_COLUMNS, F.col("processing_date").cast("string").alias("processing_date"))
    for name, key in JSON_KEYS.items():
        if name not in df.columns and key in df.columns:
            df = df.withColumnRenamed(key, name)
    for name, _ in RECORD_FIELDS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None))
    cols = []
    for name, typ in RECORD_FIELDS:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, T.VariantType):
            c = typed_field(name, c, variant_kind(c))
        elif typ.simpleString() == "int" and isinstance(df.schema[name].dataType, T.DoubleType):
            c = typed_number(name, c)
        elif typ.simpleString() == "int":
            c = F.when(c.between(-(2**31), 2**31 - 1), c.cast("int"))
        elif typ.simpleString() == "double":
            c = typed_number(name, c.cast("double"))
        else:
            c = c.cast("string")
        cols.append(c.alias(name))
    return df.select(*cols, F.col("processing_date").cast("string").alias("processing_date"))


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return lake_records(spark, root)


def report_by_make(spark: SparkSession, root: str) -> DataFrame:
    return R.report_by_make(_lake(spark, root))


def report_by_vehicle_class(spark: SparkSession, root: str) -> DataFrame:
    return R.report_by_vehicle_class(_lake(spark, root))


def report_by_fuel_type(spark: SparkSession, root: str) -> DataFrame:
    return R.report_by_fuel_type(_lake(spark, root))


def report_by_model_year(spark: SparkSession, root: str) -> DataFrame:
    return R.report_by_model_year(_lake(spark, root))


def report_by_make_and_class(spark: SparkSession, root: str) -> DataFrame:
    return R.report_by_make_and_class(_lake(spark, root))


def daily_report_by_make(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_report_by_make(_lake(spark, root))


def report_by_make_for_dates(spark: SparkSession, root: str, first: str = "2026-11-01", last: str = "2026-11-30") -> DataFrame:
    return R.report_by_make_for_dates(_lake(spark, root), first, last)


def rank_makes_by_emissions(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_makes_by_emissions(_lake(spark, root))


def group_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.group_counts(_lake(spark, root))


def report_rollup_make_class(spark: SparkSession, root: str) -> DataFrame:
    return R.report_rollup_make_class(_lake(spark, root))


def fuel_mix_by_make(spark: SparkSession, root: str) -> DataFrame:
    return R.fuel_mix_by_make(_lake(spark, root))


def emissions_trend_by_make_year(spark: SparkSession, root: str) -> DataFrame:
    return R.emissions_trend_by_make_year(_lake(spark, root))


def make_rank_within_class(spark: SparkSession, root: str) -> DataFrame:
    return R.make_rank_within_class(_lake(spark, root))


def top_models_by_emissions(spark: SparkSession, root: str) -> DataFrame:
    return R.top_models_by_emissions(_lake(spark, root))


def make_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return R.make_spelling_variants(_lake(spark, root))


def report_by_folded_make(spark: SparkSession, root: str) -> DataFrame:
    return R.report_by_folded_make(_lake(spark, root))


def exact_co2_quantiles_by_class(spark: SparkSession, root: str) -> DataFrame:
    return R.exact_co2_quantiles_by_class(_lake(spark, root))


def approx_co2_quantiles_by_class(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_co2_quantiles_by_class(_lake(spark, root))


def approx_distinct_models_by_make(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_models_by_make(_lake(spark, root))


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.partition_row_counts(_lake(spark, root))


def distinct_vehicle_configurations(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_vehicle_configurations(_lake(spark, root))


def dedupe_lake_records(spark: SparkSession, root: str) -> DataFrame:
    return R.dedupe_lake_records(_lake(spark, root))


def rating_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return R.rating_consistency_check(_lake(spark, root))


def sample_lake_by_make(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return R.sample_by_make(_lake(spark, root), fraction, seed)


def catalog_scan_conformed(spark: SparkSession, root: str) -> DataFrame:
    return conform_lake(_lake(spark, root))


_MAKE_MEASURES = """
  count(*) AS {total},
  avg(emisiones_co2)::DOUBLE AS emisiones_promedio,
  avg(consumo_combinado)::DOUBLE AS consumo_promedio,
  min(emisiones_co2)::{itype} AS emisiones_minimas,
  max(emisiones_co2)::{itype} AS emisiones_maximas,
  avg(tamano_motor)::DOUBLE AS tamano_motor_promedio"""


def _make_measures(total: str, itype: str = "INTEGER") -> str:
    return _MAKE_MEASURES.format(total=total, itype=itype)


REPORT_BY_MAKE_SQL = f"""
SELECT marca, {_make_measures('total_modelos')}
FROM vehicle_fuel_data GROUP BY marca
ORDER BY emisiones_promedio DESC NULLS LAST, marca ASC NULLS LAST"""

REPORT_BY_VEHICLE_CLASS_SQL = """
SELECT clase_vehiculo,
  count(*) AS total_vehiculos,
  avg(emisiones_co2)::DOUBLE AS emisiones_promedio,
  avg(consumo_ciudad)::DOUBLE AS consumo_ciudad_promedio,
  avg(consumo_carretera)::DOUBLE AS consumo_carretera_promedio,
  avg(cilindros)::DOUBLE AS cilindros_promedio
FROM vehicle_fuel_data GROUP BY clase_vehiculo
ORDER BY emisiones_promedio DESC NULLS LAST, clase_vehiculo ASC NULLS LAST"""

REPORT_BY_FUEL_TYPE_SQL = f"""
SELECT tipo_combustible, {_make_measures('total')}
FROM vehicle_fuel_data GROUP BY tipo_combustible"""

REPORT_BY_MODEL_YEAR_SQL = f"""
SELECT anio::INTEGER AS anio, {_make_measures('total')}
FROM vehicle_fuel_data GROUP BY anio"""

REPORT_BY_MAKE_AND_CLASS_SQL = f"""
SELECT marca, clase_vehiculo, {_make_measures('total_modelos')}
FROM vehicle_fuel_data GROUP BY marca, clase_vehiculo"""

DAILY_REPORT_BY_MAKE_SQL = f"""
SELECT processing_date, marca, {_make_measures('total_modelos')}
FROM vehicle_fuel_data GROUP BY processing_date, marca"""

REPORT_BY_MAKE_FOR_DATES_SQL = f"""
SELECT marca, {_make_measures('total_modelos')}
FROM vehicle_fuel_data
WHERE processing_date BETWEEN '2026-11-01' AND '2026-11-30'
GROUP BY marca"""

RANK_MAKES_BY_EMISSIONS_SQL = """
SELECT marca, emisiones_promedio,
  row_number() OVER (ORDER BY emisiones_promedio DESC NULLS LAST, marca ASC NULLS LAST)::INTEGER AS position
FROM (SELECT marca, avg(emisiones_co2)::DOUBLE AS emisiones_promedio
      FROM vehicle_fuel_data GROUP BY marca)"""

GROUP_COUNTS_SQL = """
SELECT 'by_make' AS report, count(*) AS groups FROM (SELECT DISTINCT marca FROM vehicle_fuel_data)
UNION ALL
SELECT 'by_vehicle_class', count(*) FROM (SELECT DISTINCT clase_vehiculo FROM vehicle_fuel_data)"""

REPORT_ROLLUP_MAKE_CLASS_SQL = """
SELECT (2 - grouping(marca) - grouping(clase_vehiculo))::INTEGER AS level, marca, clase_vehiculo,
  count(*) AS total,
  avg(emisiones_co2)::DOUBLE AS emisiones_promedio,
  min(emisiones_co2)::BIGINT AS emisiones_minimas,
  max(emisiones_co2)::BIGINT AS emisiones_maximas
FROM vehicle_fuel_data GROUP BY ROLLUP (marca, clase_vehiculo)"""

FUEL_MIX_BY_MAKE_SQL = """
SELECT marca, tipo_combustible, records,
  (records / sum(records) OVER (PARTITION BY marca))::DOUBLE AS share
FROM (SELECT marca, tipo_combustible, count(*) AS records
      FROM vehicle_fuel_data GROUP BY marca, tipo_combustible)"""

EMISSIONS_TREND_BY_MAKE_YEAR_SQL = """
SELECT marca, anio, total, emisiones_promedio,
  lag(anio) OVER w AS previous_anio,
  emisiones_promedio - lag(emisiones_promedio) OVER w AS cambio
FROM (SELECT marca, anio::BIGINT AS anio, count(*) AS total, avg(emisiones_co2)::DOUBLE AS emisiones_promedio
      FROM vehicle_fuel_data WHERE anio IS NOT NULL GROUP BY marca, anio)
WINDOW w AS (PARTITION BY marca ORDER BY anio)"""

MAKE_RANK_WITHIN_CLASS_SQL = """
SELECT clase_vehiculo, marca, records, emisiones_promedio,
  dense_rank() OVER (PARTITION BY clase_vehiculo ORDER BY emisiones_promedio)::INTEGER AS rango
FROM (SELECT clase_vehiculo, marca, count(*) AS records, avg(emisiones_co2)::DOUBLE AS emisiones_promedio
      FROM vehicle_fuel_data WHERE emisiones_co2 IS NOT NULL GROUP BY clase_vehiculo, marca)"""

TOP_MODELS_BY_EMISSIONS_SQL = """
SELECT marca, modelo, rank, mean_co2, records FROM (
  SELECT marca, modelo, mean_co2, records,
    row_number() OVER (PARTITION BY marca ORDER BY mean_co2 DESC NULLS LAST, modelo ASC)::INTEGER AS rank
  FROM (SELECT marca, modelo, avg(emisiones_co2)::DOUBLE AS mean_co2, count(*) AS records
        FROM vehicle_fuel_data WHERE modelo IS NOT NULL GROUP BY marca, modelo))
WHERE rank <= 3"""

EXACT_CO2_QUANTILES_BY_CLASS_SQL = """
WITH v AS (
  SELECT clase_vehiculo, emisiones_co2,
    row_number() OVER (PARTITION BY clase_vehiculo ORDER BY emisiones_co2) AS r,
    count(*) OVER (PARTITION BY clase_vehiculo) AS n
  FROM vehicle_fuel_data WHERE emisiones_co2 IS NOT NULL),
q AS (
  SELECT clase_vehiculo, max(n) AS n,
    max(CASE WHEN r = ceil(0.5 * n) THEN emisiones_co2 END)::BIGINT AS p50,
    max(CASE WHEN r = ceil(0.9 * n) THEN emisiones_co2 END)::BIGINT AS p90
  FROM v GROUP BY clase_vehiculo)
SELECT c.clase_vehiculo, coalesce(q.n, 0)::BIGINT AS "values", q.p50, q.p90
FROM (SELECT DISTINCT clase_vehiculo FROM vehicle_fuel_data) c
LEFT JOIN q ON c.clase_vehiculo IS NOT DISTINCT FROM q.clase_vehiculo"""

PARTITION_ROW_COUNTS_SQL = """
SELECT processing_date, count(*) AS records, count(DISTINCT marca) AS makes
FROM vehicle_fuel_data GROUP BY processing_date"""

_RECORD_COLS = ", ".join(n for n, _ in RECORD_FIELDS)

DISTINCT_VEHICLE_CONFIGURATIONS_SQL = f"""
SELECT {_RECORD_COLS}, count(*) AS records, min(processing_date) AS first_date, max(processing_date) AS last_date
FROM vehicle_fuel_data GROUP BY ALL"""

DEDUPE_LAKE_RECORDS_SQL = f"""
SELECT {_RECORD_COLS}, processing_date, count(*) AS copies
FROM vehicle_fuel_data GROUP BY ALL"""

RATING_CONSISTENCY_CHECK_SQL = """
WITH r AS (
  SELECT 'cylinders_not_positive' AS rule, marca,
    count(*) FILTER (WHERE cilindros IS NOT NULL AND cilindros <= 0) AS violations,
    count(*) FILTER (WHERE cilindros IS NOT NULL) AS checked
  FROM vehicle_fuel_data GROUP BY marca
  UNION ALL
  SELECT 'combined_outside_range', marca,
    count(*) FILTER (WHERE consumo_combinado IS NOT NULL AND consumo_ciudad IS NOT NULL AND consumo_carretera IS NOT NULL
      AND (consumo_combinado < least(consumo_ciudad, consumo_carretera) OR consumo_combinado > greatest(consumo_ciudad, consumo_carretera))),
    count(*) FILTER (WHERE consumo_combinado IS NOT NULL AND consumo_ciudad IS NOT NULL AND consumo_carretera IS NOT NULL)
  FROM vehicle_fuel_data GROUP BY marca
  UNION ALL
  SELECT 'year_out_of_range', marca,
    count(*) FILTER (WHERE anio IS NOT NULL AND (anio < 1950 OR anio > 2028)),
    count(*) FILTER (WHERE anio IS NOT NULL)
  FROM vehicle_fuel_data GROUP BY marca)
SELECT rule, marca, violations, checked FROM r WHERE violations > 0"""

CATALOG_SCAN_CONFORMED_SQL = """
SELECT marca, modelo, clase_vehiculo,
  CASE WHEN anio BETWEEN -2147483648 AND 2147483647 THEN anio::INTEGER END AS anio,
  tamano_motor,
  CASE WHEN cilindros BETWEEN -2147483648 AND 2147483647 THEN cilindros::INTEGER END AS cilindros,
  transmision, tipo_combustible, consumo_ciudad, consumo_carretera, consumo_combinado,
  CASE WHEN consumo_mpg BETWEEN -2147483648 AND 2147483647 THEN consumo_mpg::INTEGER END AS consumo_mpg,
  CASE WHEN emisiones_co2 BETWEEN -2147483648 AND 2147483647 THEN emisiones_co2::INTEGER END AS emisiones_co2,
  processing_date
FROM vehicle_fuel_data"""


def co2_regression(spark: SparkSession, root: str, train_until: str = "2026-12-15") -> DataFrame:
    """Fit CO2 on the partitions up to ``train_until``, save the model for
    scoring new records, and report its accuracy on the later partitions."""
    import os

    from emberlake.operators.models import fit_co2_model, regression_accuracy
    from emberlake.session import work_dir

    model, scored = fit_co2_model(_lake(spark, root), train_until)
    model.write().save(os.path.join(work_dir(spark, "models"), "co2_regression"))
    return regression_accuracy(scored)


def vehicle_segments_kmeans(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Every record with all segment features present, labelled with its
    k-means segment of engine size, cylinders and consumption."""
    from emberlake.operators.models import segment_vehicles

    _, labelled = segment_vehicles(_lake(spark, root), k)
    return labelled
