"""Models over landed vehicle records, fitted with Spark ML.

Both models train distributed over the whole table: linear regression by
its normal-equation / L-BFGS solver over partition-local statistics, and
k-means by Lloyd iterations whose per-cluster sums are merged across
partitions.  Nothing is sampled or collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Interaction, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

CO2_NUMERIC = ["consumo_ciudad", "consumo_carretera", "consumo_combinado", "tamano_motor", "cilindros"]
CO2_FEATURES = CO2_NUMERIC + ["tipo_combustible"]


def co2_training_rows(records: DataFrame) -> DataFrame:
    """Rows with the label and every feature present, features as doubles."""
    rows = records.select(
        *[F.col(c).cast("double").alias(c) for c in CO2_NUMERIC],
        "tipo_combustible",
        F.col("emisiones_co2").cast("double").alias("label"),
        "processing_date",
    )
    return rows.dropna(subset=CO2_NUMERIC + ["tipo_combustible", "label"])


def co2_pipeline() -> Pipeline:
    """CO2 from consumption, engine and fuel type.

    Emissions are close to proportional to fuel burnt with a factor that
    depends on the fuel, so besides the plain features the model gets the
    combined consumption crossed with the one-hot fuel type.
    """
    fuel_idx = StringIndexer(inputCol="tipo_combustible", outputCol="fuel_idx", handleInvalid="keep")
    fuel_vec = OneHotEncoder(inputCol="fuel_idx", outputCol="fuel_vec", dropLast=False, handleInvalid="keep")
    comb = VectorAssembler(inputCols=["consumo_combinado"], outputCol="comb_vec")
    cross = Interaction(inputCols=["comb_vec", "fuel_vec"], outputCol="comb_by_fuel")
    assemble = VectorAssembler(inputCols=CO2_NUMERIC + ["fuel_vec", "comb_by_fuel"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=100)
    return Pipeline(stages=[fuel_idx, fuel_vec, comb, cross, assemble, lr])


def fit_co2_model(records: DataFrame, train_until: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on processing dates up to ``train_until``; return the model and
    the later rows, scored."""
    rows = co2_training_rows(records)
    train = rows.where(F.col("processing_date") <= train_until)
    test = rows.where(F.col("processing_date") > train_until)
    model = co2_pipeline().fit(train)
    return model, model.transform(test)


def regression_accuracy(scored: DataFrame) -> DataFrame:
    """``test_rows, rmse, r2`` of scored rows, in one aggregation pass."""
    err = F.col("prediction") - F.col("label")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum("label").alias("s"),
        F.sum(F.col("label") * F.col("label")).alias("ss"),
    )
    sst = F.col("ss") - F.col("s") * F.col("s") / F.col("n")
    return stats.select(
        F.col("n").cast("bigint").alias("test_rows"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )


SEGMENT_FEATURES = ["tamano_motor", "cilindros", "consumo_ciudad", "consumo_carretera", "consumo_combinado"]

ROWS_PER_TASK = 1_000_000


def segment_pipeline(k: int = 6, seed: int = 7) -> Pipeline:
    """Standardised engine and consumption features into k-means."""
    assemble = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40)
    return Pipeline(stages=[assemble, scale, km])


def segment_vehicles(records: DataFrame, k: int = 6, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit segments on records with all features present and label them."""
    rows = records.select(
        *[c for c in records.columns if c not in SEGMENT_FEATURES],
        *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES],
    ).dropna(subset=SEGMENT_FEATURES)
    # The iterations keep their rows in memory, which takes far more room than packed files do.
    tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    spread = rows.select(*SEGMENT_FEATURES).repartition(tasks) if tasks > 1 else rows
    model = segment_pipeline(k, seed).fit(spread)
    labelled = model.transform(rows).drop("raw_features", "features")
    return model, labelled.withColumn("segment", F.col("segment").cast("int"))
