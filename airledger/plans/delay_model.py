"""Expected arrival delays of live flights, learnt from the flight history with Spark ML.

A linear model takes the departure delay, the airline and the departure airport. Airlines and airports are
hashed into features, so one that the history lacks adds nothing to the estimate. The feed's own
arrival fields are not used. A flight without a departure delay counts as leaving as late as the average one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, Imputer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from airledger.schemas import CARRIER
from airledger.sinks.publish import folder_state

def delay_history(cleaned: DataFrame) -> DataFrame:
    """Flown flights with both delays known, under the feature names of live flights."""
    known = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    flown = cleaned.where((F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & known("DepDelay") & known("ArrDelay"))
    return flown.select(F.col("DepDelay").alias("departure_delay"), F.col(CARRIER).alias("airline"), F.col("Origin").alias("airport"), F.col("ArrDelay").alias("label"))


def fit_delay_model(history: DataFrame) -> PipelineModel:
    return Pipeline(stages=[
        Imputer(inputCol="departure_delay", outputCol="departure_delay_known"),
        FeatureHasher(inputCols=["departure_delay_known", "airline", "airport"], outputCol="features", numFeatures=1 << 14),
        LinearRegression(solver="l-bfgs", regParam=0.01, maxIter=50, predictionCol="predicted_arrival_delay"),
    ]).fit(history)


def delay_model(spark: SparkSession, history: DataFrame, path: str) -> PipelineModel | None:
    """The model saved at ``path``, fitted and saved first if there is none; None without any history."""
    if folder_state(spark, f"{path}/metadata") == "ready":
        return PipelineModel.load(path)
    if history.isEmpty():
        return None
    model = fit_delay_model(history)
    model.write().overwrite().save(path)
    return model


def predict_arrival_delays(current: DataFrame, model: PipelineModel | None) -> DataFrame:
    """One row for each current flight that is not cancelled, with its expected arrival delay in minutes."""
    flights = current.where(~F.col("flight_status").eqNullSafe("cancelled")).select("flight_id", "flight_status", "departure_delay", "arrival_delay", F.col("airline_id").alias("airline"), F.col("departure_iata").alias("airport"))
    columns = ["flight_id", "flight_status", "departure_delay", "arrival_delay"]
    if model is None:
        return flights.select(*columns, F.lit(None).cast("double").alias("predicted_arrival_delay"))
    asked = flights.withColumnRenamed("departure_delay", "reported").withColumn("departure_delay", F.col("reported").cast("double"))
    return model.transform(asked).select("flight_id", "flight_status", F.col("reported").alias("departure_delay"), "arrival_delay", "predicted_arrival_delay")
