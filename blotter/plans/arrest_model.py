"""Predict from a report's other details whether it ends in an arrest.

Labels with many values, such as descriptions, are hashed into a fixed number of input
columns: nothing about a value has to be learned, collected or joined beforehand, no
outcome enters an encoding, and values that appear later find their place as well. A
logistic regression with a small penalty learns from the known outcomes of earlier years.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import hour_of
from blotter.functions.keys import clean_label, year_text
from blotter.operators.grouping import latest_per_key
from blotter.plans.resolutions import ARREST_OUTCOMES

LEARNING_YEARS = tuple(str(year) for year in range(2003, 2017))
SCORED_YEARS = ("2017", "2018")
INPUTS = ("category", "descript", "district", "hour", "weekday")
HASHED_COLUMNS = 1 << 14
#: Scores stay this far from 0 and 1.
MARGIN = 1e-6


def arrest_inputs(reports: DataFrame) -> DataFrame:
    """Inputs of the latest copy of each report, its year and whether it was an arrest.

    ``arrest`` is NULL where the outcome is unknown. A missing label is a value of its own.
    """
    columns = ("category", "descript", "pd_district", "time", "day_of_week", "date", "resolution")
    latest = latest_per_key(reports.select("pd_id", "ingested_at", *columns), "pd_id", "ingested_at")
    inputs = {
        "category": clean_label("category"),
        "descript": clean_label("descript"),
        "district": clean_label("pd_district"),
        "hour": hour_of("time").cast("string"),
        "weekday": clean_label("day_of_week"),
    }
    return latest.select(
        "pd_id",
        year_text("date").alias("the_year"),
        F.col("resolution").isin(*ARREST_OUTCOMES).cast("double").alias("arrest"),
        *(F.coalesce(value, F.lit("")).alias(name) for name, value in inputs.items()),
    )


def fit_arrest_model(known: DataFrame, penalty: float = 1e-4) -> PipelineModel:
    """Learn from reports with a known outcome."""
    hasher = FeatureHasher(inputCols=list(INPUTS), outputCol="features", numFeatures=HASHED_COLUMNS)
    regression = LogisticRegression(
        labelCol="arrest", regParam=penalty, standardization=False, maxIter=50
    )
    return Pipeline(stages=[hasher, regression]).fit(known)


def predict_arrests(reports: DataFrame, out: str) -> DataFrame:
    """Score the reports of the later years with what the earlier years teach.

    Writes the model to ``<out>/model``, the scores to ``<out>/scores`` and to
    ``<out>/metrics`` the mean log loss over the scored reports with a known outcome,
    beside that of giving each the arrest rate of the learning years. Returns ``pd_id``
    and ``arrest_probability``. Without any known outcome of either kind there is nothing
    to learn, and every report gets the rate itself.
    """
    spark = reports.sparkSession
    years = [*LEARNING_YEARS, *SCORED_YEARS]
    inputs = arrest_inputs(reports).where(F.col("the_year").isin(years)).checkpoint()
    known = inputs.where(F.col("the_year").isin(*LEARNING_YEARS) & F.col("arrest").isNotNull())
    rate = known.agg(F.avg("arrest")).first()[0]
    scored = inputs.where(F.col("the_year").isin(*SCORED_YEARS))
    base = F.lit(min(max(0.5 if rate is None else rate, MARGIN), 1 - MARGIN))
    probability = base
    if rate is not None and 0 < rate < 1:
        model = fit_arrest_model(known)
        model.write().overwrite().save(f"{out}/model")
        scored = model.transform(scored)
        probability = F.element_at(vector_to_array("probability"), 2)
        probability = F.least(F.greatest(probability, F.lit(MARGIN)), F.lit(1 - MARGIN))
    scored.select("pd_id", "arrest", probability.alias("arrest_probability")).write.mode(
        "overwrite"
    ).parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")

    def loss(p):
        return F.avg(-F.log(F.when(F.col("arrest") == 1, p).otherwise(1 - p)))

    scores.where("arrest is not null").agg(
        F.count("*").alias("judged"),
        loss(F.col("arrest_probability")).alias("log_loss"),
        loss(base).alias("constant_log_loss"),
    ).write.mode("overwrite").parquet(f"{out}/metrics")
    return scores.select("pd_id", "arrest_probability")
