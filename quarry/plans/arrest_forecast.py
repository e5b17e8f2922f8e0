"""How likely is each recent incident to end in an arrest? Open cases can be ranked by it for follow-up."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.incident_intake import typed_incidents
from quarry.sources.sinks import stored
from quarry.sources.tables import read_table

RECENT_DAYS = 365
#: What the estimate depends on. Each has a few hundred values at most, whatever the number of incidents.
INPUTS = ["iucr", "location_description", "domestic", "area", "hour", "weekday", "month"]


def arrest_model(penalty: float = 0.01) -> Pipeline:
    """Logistic regression with a weight for every value of every input; values not learned have none."""
    indexed, encoded = [f"{c}_at" for c in INPUTS], [f"{c}_on" for c in INPUTS]
    return Pipeline(stages=[
        StringIndexer(inputCols=INPUTS, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False),
        VectorAssembler(inputCols=encoded, outputCol="inputs"),
        # Weights are held down alike for rare and frequent values, so that rare ones are not learned by heart.
        LogisticRegression(featuresCol="inputs", labelCol="label", probabilityCol="chances", regParam=penalty,
                           standardization=False, maxIter=50)])


def arrest_chances(incidents: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """``id, occurred, arrest, probability, past_share`` of incidents less than ``recent_days`` before the latest.

    Everything is learned from earlier incidents; ``past_share`` is their share of arrests. A missing
    value counts as a value of its own. Without earlier incidents there are no rows.
    """
    derived = {"hour": F.hour("occurred"), "weekday": F.dayofweek("occurred"), "month": F.month("occurred")}
    text = lambda c: F.coalesce(F.concat(F.lit("="), derived.get(c, F.col(c)).cast("string")), F.lit("missing")).alias(c)
    rows = stored(incidents.select("id", "occurred", "arrest", F.col("arrest").cast("double").alias("label"),
                                   *[text(c) for c in INPUTS]), "arrest-inputs")
    recent_from = F.timestamp_add("DAY", F.lit(-recent_days), rows.select(F.max("occurred")).scalar())
    recent, past = rows.where(F.col("occurred") > recent_from), rows.where((F.col("occurred") <= recent_from) & F.col("label").isNotNull())
    columns = ["id", "occurred", "arrest"]
    share = past.agg(F.avg("label")).first()[0]
    if share is None:
        return recent.limit(0).select(*columns, F.lit(0.0).alias("probability"), F.lit(0.0).alias("past_share"))
    scored = arrest_model().fit(past).transform(recent)
    return scored.select(*columns, vector_to_array("chances")[1].alias("probability"), F.lit(share).alias("past_share"))


def log_loss(scored: DataFrame) -> DataFrame:
    """One row: ``incidents`` and the mean log loss of the model and of giving each the past share."""

    def loss(chance: str):
        sure = F.when(F.col("arrest"), F.col(chance)).otherwise(1 - F.col(chance))
        return F.avg(-F.log(F.greatest(sure, F.lit(1e-15))))

    return scored.where("arrest is not null").agg(F.count(F.lit(1)).alias("incidents"), loss("probability").alias("model_log_loss"),
                                                  loss("past_share").alias("past_share_log_loss"))


def _chances(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrest_chances(typed_incidents(read_table(spark, data_dir, "incidents")))


def incident_arrest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent incidents with their estimated chance of an arrest."""
    return _chances(spark, data_dir).drop("past_share")


def incident_arrest_forecast_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good the estimates are, beside giving every incident the past share of arrests."""
    return log_loss(_chances(spark, data_dir))
