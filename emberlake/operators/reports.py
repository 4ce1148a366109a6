"""Grouped emission and consumption reports over vehicle records.

Every report is a plain ``DataFrame -> DataFrame`` function built from
native Spark aggregates, so the same code serves the landed lake, records
typed straight from CSV, and streaming micro-batches.  Each grouping runs as
a partial aggregate before the shuffle and a final aggregate after it, so a
make holding a third of all rows costs one partial row per input task, not a
hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, Window

from emberlake.functions.text import fold_text


def _make_measures(total_name: str, int_type: str = "int") -> list[Column]:
    return [
        F.count(F.lit(1)).alias(total_name),
        F.avg("emisiones_co2").cast("double").alias("emisiones_promedio"),
        F.avg("consumo_combinado").cast("double").alias("consumo_promedio"),
        F.min("emisiones_co2").cast(int_type).alias("emisiones_minimas"),
        F.max("emisiones_co2").cast(int_type).alias("emisiones_maximas"),
        F.avg("tamano_motor").cast("double").alias("tamano_motor_promedio"),
    ]


def _class_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_vehiculos"),
        F.avg("emisiones_co2").cast("double").alias("emisiones_promedio"),
        F.avg("consumo_ciudad").cast("double").alias("consumo_ciudad_promedio"),
        F.avg("consumo_carretera").cast("double").alias("consumo_carretera_promedio"),
        F.avg("cilindros").cast("double").alias("cilindros_promedio"),
    ]


def by_mean_emissions(report: DataFrame, key: str) -> DataFrame:
    """Order a report by mean CO2, highest first and NULL means last.

    Equal means are ordered by the group key ascending, NULL key last, so
    repeated runs write the same order.
    """
    return report.orderBy(F.col("emisiones_promedio").desc_nulls_last(), F.col(key).asc_nulls_last())


def report_by_make(records: DataFrame) -> DataFrame:
    """One row per exact ``marca`` with its count, CO2 mean/min/max and means
    of combined consumption and engine size, highest mean CO2 first."""
    report = records.groupBy("marca").agg(*_make_measures("total_modelos"))
    return by_mean_emissions(report, "marca")


def report_by_vehicle_class(records: DataFrame) -> DataFrame:
    """One row per exact ``clase_vehiculo`` (NULL its own group) with its
    count and means of CO2, city and highway consumption and cylinders."""
    report = records.groupBy("clase_vehiculo").agg(*_class_measures())
    return by_mean_emissions(report, "clase_vehiculo")


def report_by_fuel_type(records: DataFrame) -> DataFrame:
    """The manufacturer measures grouped by fuel type code."""
    report = records.groupBy("tipo_combustible").agg(*_make_measures("total"))
    return by_mean_emissions(report, "tipo_combustible")


def report_by_model_year(records: DataFrame) -> DataFrame:
    """The manufacturer measures per model year, in year order (NULL last)."""
    report = records.groupBy(F.col("anio").cast("int").alias("anio")).agg(*_make_measures("total"))
    return report.orderBy(F.col("anio").asc_nulls_last())


def report_by_make_and_class(records: DataFrame) -> DataFrame:
    """The manufacturer measures per (make, vehicle class) pair."""
    report = records.groupBy("marca", "clase_vehiculo").agg(*_make_measures("total_modelos"))
    return report.orderBy(F.col("marca").asc_nulls_last(), F.col("clase_vehiculo").asc_nulls_last())


def daily_report_by_make(records: DataFrame) -> DataFrame:
    """The manufacturer measures per processing date and make."""
    return records.groupBy("processing_date", "marca").agg(*_make_measures("total_modelos"))


def report_by_make_for_dates(records: DataFrame, first: str, last: str) -> DataFrame:
    """The manufacturer report over processing dates ``first``..``last``.

    The range is a filter on the partition column, so a partitioned scan
    prunes every other date folder before reading a byte.
    """
    chosen = records.where(F.col("processing_date").between(F.lit(first), F.lit(last)))
    return report_by_make(chosen)


def rank_makes_by_emissions(records: DataFrame) -> DataFrame:
    """Makes with their mean CO2 and a gap-free 1-based position.

    The ranking window runs over one row per make, after aggregation.
    """
    means = records.groupBy("marca").agg(F.avg("emisiones_co2").cast("double").alias("emisiones_promedio"))
    order = Window.orderBy(F.col("emisiones_promedio").desc_nulls_last(), F.col("marca").asc_nulls_last())
    return means.withColumn("position", F.row_number().over(order).cast("int")).orderBy("position")


def group_counts(records: DataFrame) -> DataFrame:
    """Number of rows each report writes: distinct makes and distinct vehicle
    classes, a NULL group counting once."""
    makes = records.select("marca").distinct().agg(F.count(F.lit(1)).alias("groups"))
    classes = records.select("clase_vehiculo").distinct().agg(F.count(F.lit(1)).alias("groups"))
    return makes.select(F.lit("by_make").alias("report"), "groups").unionByName(
        classes.select(F.lit("by_vehicle_class").alias("report"), "groups")
    )


def report_rollup_make_class(records: DataFrame) -> DataFrame:
    """Totals per (make, class), per make and overall in one table.

    ``level`` tells subtotal rows (1 and 0) apart from data groups whose own
    key is NULL.
    """
    rolled = records.rollup("marca", "clase_vehiculo").agg(
        F.count(F.lit(1)).alias("total"),
        F.avg("emisiones_co2").cast("double").alias("emisiones_promedio"),
        F.min("emisiones_co2").cast("bigint").alias("emisiones_minimas"),
        F.max("emisiones_co2").cast("bigint").alias("emisiones_maximas"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(
        level.alias("level"), "marca", "clase_vehiculo", "total",
        "emisiones_promedio", "emisiones_minimas", "emisiones_maximas",
    )


def fuel_mix_by_make(records: DataFrame) -> DataFrame:
    """Per make and fuel type, the record count and its share of the make.

    The share's denominator is a window over the aggregated pairs, which
    hold one row per (make, fuel type), never the raw records.
    """
    pairs = records.groupBy("marca", "tipo_combustible").agg(F.count(F.lit(1)).alias("records"))
    make_total = F.sum("records").over(Window.partitionBy("marca"))
    return pairs.withColumn("share", (F.col("records") / make_total).cast("double"))


def emissions_trend_by_make_year(records: DataFrame) -> DataFrame:
    """Mean CO2 per make and model year, with the change from the make's
    previous model year present."""
    yearly = (
        records.where(F.col("anio").isNotNull())
        .groupBy("marca", F.col("anio").cast("bigint").alias("anio"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.avg("emisiones_co2").cast("double").alias("emisiones_promedio"),
        )
    )
    by_year = Window.partitionBy("marca").orderBy("anio")
    return (
        yearly.withColumn("previous_anio", F.lag("anio").over(by_year))
        .withColumn("_prev_mean", F.lag("emisiones_promedio").over(by_year))
        .withColumn("cambio", F.col("emisiones_promedio") - F.col("_prev_mean"))
        .drop("_prev_mean")
    )


def make_rank_within_class(records: DataFrame) -> DataFrame:
    """Dense rank of makes by mean CO2 within each vehicle class, lowest
    first; only pairs with at least one CO2 value take part."""
    pairs = (
        records.where(F.col("emisiones_co2").isNotNull())
        .groupBy("clase_vehiculo", "marca")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("emisiones_co2").cast("double").alias("emisiones_promedio"),
        )
    )
    order = Window.partitionBy("clase_vehiculo").orderBy("emisiones_promedio")
    return pairs.withColumn("rango", F.dense_rank().over(order).cast("int"))


def top_models_by_emissions(records: DataFrame, top: int = 3) -> DataFrame:
    """For each make, its ``top`` models by mean CO2, highest first.

    Ranking runs over one row per (make, model) after aggregation.
    """
    pairs = (
        records.where(F.col("modelo").isNotNull())
        .groupBy("marca", "modelo")
        .agg(
            F.avg("emisiones_co2").cast("double").alias("mean_co2"),
            F.count(F.lit(1)).alias("records"),
        )
    )
    order = Window.partitionBy("marca").orderBy(F.col("mean_co2").desc_nulls_last(), F.col("modelo").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select("marca", "modelo", "rank", "mean_co2", "records")


def _fold_spellings(records: DataFrame) -> DataFrame:
    """Per exact spelling of ``marca``: its folded form.

    The fold runs once per distinct spelling, after a shuffle-free partial
    aggregation has reduced the records to one row per spelling.
    """
    spellings = records.groupBy("marca").agg(F.count(F.lit(1)).alias("records"))
    return spellings.withColumn("folded", fold_text(F.col("marca")))


def make_spelling_variants(records: DataFrame) -> DataFrame:
    """Spellings of a make that differ only in case, surrounding white space
    or Unicode normal form, with row counts per spelling."""
    spellings = _fold_spellings(records).where(F.col("marca").isNotNull())
    per_fold = Window.partitionBy("folded")
    return (
        spellings.withColumn("spellings", F.count(F.lit(1)).over(per_fold))
        .where(F.col("spellings") >= 2)
        .select("folded", "marca", "records", "spellings")
    )


def report_by_folded_make(records: DataFrame) -> DataFrame:
    """The manufacturer report with spelling variants of a make merged.

    Records are first aggregated per exact spelling (sums and counts, which
    merge exactly), the spelling is folded once per group, and the partial
    groups are merged by folded form.
    """
    partial = records.groupBy("marca").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("emisiones_co2").cast("double").alias("s_co2"),
        F.count("emisiones_co2").alias("n_co2"),
        F.sum("consumo_combinado").alias("s_comb"),
        F.count("consumo_combinado").alias("n_comb"),
        F.sum("tamano_motor").alias("s_eng"),
        F.count("tamano_motor").alias("n_eng"),
        F.min("emisiones_co2").cast("bigint").alias("mn"),
        F.max("emisiones_co2").cast("bigint").alias("mx"),
    ).withColumn("marca_plegada", fold_text(F.col("marca")))
    merged = partial.groupBy("marca_plegada").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("total_modelos"),
        (F.sum("s_co2") / F.sum("n_co2")).alias("emisiones_promedio"),
        (F.sum("s_comb") / F.sum("n_comb")).alias("consumo_promedio"),
        F.min("mn").alias("emisiones_minimas"),
        F.max("mx").alias("emisiones_maximas"),
        (F.sum("s_eng") / F.sum("n_eng")).alias("tamano_motor_promedio"),
    )
    return by_mean_emissions(merged, "marca_plegada")


def exact_co2_quantiles_by_class(records: DataFrame, quantiles=(0.5, 0.9)) -> DataFrame:
    """Exact nearest-rank CO2 quantiles per vehicle class.

    Instead of sorting every record of a class in one task, records are
    first counted per (class, CO2 value).  The cumulative count then runs over
    the distinct values of a class only, which for integer emissions is a few
    hundred rows however large the class is.
    """
    values = records.where(F.col("emisiones_co2").isNotNull())
    hist = values.groupBy("clase_vehiculo", "emisiones_co2").agg(F.count(F.lit(1)).alias("c"))
    cum = Window.partitionBy("clase_vehiculo").orderBy("emisiones_co2").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_class = Window.partitionBy("clase_vehiculo")
    hist = hist.withColumn("cum", F.sum("c").over(cum)).withColumn("n", F.sum("c").over(per_class))
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.lit(q) * F.col("n")), F.col("emisiones_co2")))
        .cast("bigint")
        .alias(f"p{int(round(q * 100))}")
        for q in quantiles
    ]
    found = hist.groupBy("clase_vehiculo").agg(F.first("n").alias("values"), *picks)
    classes = records.select("clase_vehiculo").distinct()
    out = classes.join(found, classes["clase_vehiculo"].eqNullSafe(found["clase_vehiculo"]), "left").select(
        classes["clase_vehiculo"],
        F.coalesce(found["values"], F.lit(0)).cast("bigint").alias("values"),
        *[found[f"p{int(round(q * 100))}"] for q in quantiles],
    )
    return out


def approx_co2_quantiles_by_class(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate CO2 median and 90th percentile per class in bounded memory.

    ``percentile_approx`` keeps a mergeable sketch per class whose rank error
    is at most ``n / accuracy``.
    """
    return records.groupBy("clase_vehiculo").agg(
        F.count("emisiones_co2").alias("values"),
        F.percentile_approx("emisiones_co2", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "clase_vehiculo",
        "values",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
    )


def approx_distinct_models_by_make(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per make, exact row count and a HyperLogLog++ estimate of its distinct
    non-NULL models."""
    return records.groupBy("marca").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("modelo", rsd=rsd).cast("bigint").alias("models_estimate"),
    )


def partition_row_counts(records: DataFrame) -> DataFrame:
    """Rows and distinct makes per processing date."""
    return records.groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("marca").alias("makes"),
    ).orderBy("processing_date")


def distinct_vehicle_configurations(records: DataFrame) -> DataFrame:
    """Distinct 13-field configurations with their delivery count and the
    first and last processing date they were delivered on."""
    from emberlake.schema import RECORD_COLUMNS

    return records.groupBy(*RECORD_COLUMNS).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("processing_date").alias("first_date"),
        F.max("processing_date").alias("last_date"),
    )


def dedupe_lake_records(records: DataFrame) -> DataFrame:
    """Exact repeated rows collapsed to one, with the number of copies."""
    return records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))


def consistency_rules() -> list[tuple[str, list[str], Column]]:
    """Rating sanity rules: (name, fields the rule needs, violation predicate)."""
    return [
    ("cylinders_not_positive", ["cilindros"], F.col("cilindros") <= 0),
    (
        "combined_outside_range",
        ["consumo_combinado", "consumo_ciudad", "consumo_carretera"],
        (F.col("consumo_combinado") < F.least("consumo_ciudad", "consumo_carretera"))
        | (F.col("consumo_combinado") > F.greatest("consumo_ciudad", "consumo_carretera")),
    ),
    ("year_out_of_range", ["anio"], (F.col("anio") < 1950) | (F.col("anio") > 2028)),
    ]


def rating_consistency_check(records: DataFrame) -> DataFrame:
    """Per rule and make, rows violating the rule and rows it could judge.

    All rules are evaluated in one aggregation pass; the per-make counters
    are then unpivoted into one row per (rule, make).
    """
    rules = consistency_rules()
    aggs = []
    for name, needed, bad in rules:
        judged = F.lit(True)
        for col in needed:
            judged = judged & F.col(col).isNotNull()
        aggs.append(F.count_if(judged).alias(f"{name}__checked"))
        aggs.append(F.count_if(judged & bad).alias(f"{name}__violations"))
    per_make = records.groupBy("marca").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("rule"),
            F.col(f"{name}__violations").alias("violations"),
            F.col(f"{name}__checked").alias("checked"),
        )
        for name, _, _ in rules
    ]))
    return (
        per_make.select("marca", rows.alias("r"))
        .select(F.col("r.rule").alias("rule"), "marca", F.col("r.violations").alias("violations"), F.col("r.checked").alias("checked"))
        .where(F.col("violations") > 0)
    )


def sample_by_make(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    A Bernoulli draw per row keeps every make's share in expectation
    (stratification with equal rates) and repeats are drawn separately.  The
    draw hashes the seed and the row's place in its file, so the same files
    give the same sample however they are split over tasks.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return records.where(F.shiftrightunsigned(draw, 11) < F.lit(int(fraction * (1 << 53))))


def zone_report(records: DataFrame, key: str) -> DataFrame:
    """Every measure of the two published reports, for the groups of any record field.

    One row per value of ``key`` as text in ``grupo`` (NULL its own group) with
    its number of records, mean and extreme emissions and mean consumptions,
    engine size and cylinders.
    """
    mean = lambda field, name: F.avg(field).alias(f"{name}_promedio")
    return records.groupBy(F.col(key).cast("string").alias("grupo")).agg(
        F.count(F.lit(1)).alias("total"),
        mean("emisiones_co2", "emisiones"), mean("consumo_combinado", "consumo"),
        F.min("emisiones_co2").alias("emisiones_minimas"), F.max("emisiones_co2").alias("emisiones_maximas"),
        *(mean(c, c) for c in ("tamano_motor", "consumo_ciudad", "consumo_carretera", "cilindros")),
    )
