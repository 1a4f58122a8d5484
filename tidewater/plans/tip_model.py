"""A linear model of the taxi tip from distance, fare, passengers and payment type.

Model rows follow the model rules below; the train/test split is a hash of
each trip's values, so it is the same for the same data whatever its layout.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import half_up
from tidewater.operators.clean import keep
from tidewater.operators.ml import coefficients, fit_linear, predict, regression_metrics, split
from tidewater.plans.taxi import trips_table
from tidewater.workspace import fresh_dir

# Model inputs, in the order the fitted model expects them.
FEATURES = ["trip_distance", "fare_amount", "passenger_count", "payment_type"]
LABEL = "tip_amount"


def model_rows(trips: DataFrame) -> DataFrame:
    """Trips the model learns from: 0 < fare < 200, 0 < distance < 100,
    0 <= tip < 100, passengers >= 1, and no NULL in the five columns."""
    return keep(
        trips,
        F.col("fare_amount") > 0,
        F.col("fare_amount") < 200,
        F.col("trip_distance") > 0,
        F.col("trip_distance") < 100,
        F.col("tip_amount") >= 0,
        F.col("tip_amount") < 100,
        F.col("passenger_count") >= 1,
        F.col("payment_type").isNotNull(),
    )


def split_rows(trips: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Model rows with their part, 'train' or 'test' (hash of all trip columns)."""
    parted = split(model_rows(trips), test_share, seed)
    return parted.select(*FEATURES, LABEL, "part")


def fit(trips: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the tip model on the train part."""
    train = split_rows(trips, seed).where(F.col("part") == "train")
    return fit_linear(train, FEATURES, LABEL)


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(coefficients(model, FEATURES), "term string, coefficient double")


def predictions(model: PipelineModel, trips: DataFrame, seed: int = 42) -> DataFrame:
    """Actual and predicted tip of each held-out trip, rounded to cents."""
    test = split_rows(trips, seed).where(F.col("part") == "test")
    scored = predict(model, test)
    return scored.select(
        "trip_distance",
        "fare_amount",
        "passenger_count",
        "payment_type",
        half_up(LABEL, 2).alias("actual_tip"),
        half_up("prediction", 2).alias("predicted_tip"),
    )


def metrics(model: PipelineModel, trips: DataFrame, seed: int = 42) -> DataFrame:
    """RMSE and R² of the unrounded predictions on the held-out trips."""
    test = split_rows(trips, seed).where(F.col("part") == "test")
    return regression_metrics(predict(model, test), LABEL)


def run_split(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(trips_table(spark, root))


def run_fit(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save the model (with its feature order) and report its coefficients."""
    model = fit(trips_table(spark, root))
    model.write().overwrite().save(model_dir or fresh_dir(spark, "tip-model"))
    return coefficient_table(spark, model)


def run_predictions(spark: SparkSession, root: str) -> DataFrame:
    trips = trips_table(spark, root)
    return predictions(fit(trips), trips)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    trips = trips_table(spark, root)
    return metrics(fit(trips), trips)
