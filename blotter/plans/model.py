"""Predict an offense's category from where and when it happened.

The training set is the latest copy of each report with a category, from
the training years; the later years are scored. Inputs are only
place and time: district label, hour text, weekday text and a coordinate grid
cell, each one-hot encoded (unseen values fall into an extra slot). A
multinomial logistic regression, trained by Spark ML's distributed L-BFGS,
gives a probability for every training category. Reports alike in label and inputs
train as one weighted example: the model is the same, and the number of examples is
bounded by the combinations that occur, not by the reports.

The job saves the fitted pipeline and a metrics table with accuracy and log
loss on the scored rows, next to the same measures for the baseline that
always predicts the training frequencies.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.keys import coordinate, hour_text, year_text
from blotter.operators.grouping import latest_per_key

FEATURES = ("f_district", "f_hour", "f_weekday", "f_cell")
# Probability floor used when scoring the log loss (as Spark's evaluator).
EPSILON = 1e-15


def model_inputs(df: DataFrame, cell: float = 0.02) -> DataFrame:
    """One row per report id (latest copy) with label, year and feature text."""
    latest = latest_per_key(df, "pd_id", "ingested_at")
    gx = F.floor(coordinate("x") / F.lit(cell)).cast("string")
    gy = F.floor(coordinate("y") / F.lit(cell)).cast("string")

    def level(value) -> F.Column:
        # Prefixed so empty text is a level of its own, NULL another.
        return F.coalesce(F.concat(F.lit("="), value), F.lit("<null>"))

    return latest.select(
        "pd_id",
        F.col("category").alias("label_text"),
        year_text("date").alias("the_year"),
        level(F.col("pd_district")).alias("f_district"),
        level(hour_text("time")).alias("f_hour"),
        level(F.col("day_of_week")).alias("f_weekday"),
        level(F.concat(gx, F.lit(":"), gy)).alias("f_cell"),
    )


def _pipeline(reg_param: float, labels: list[str]) -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(FEATURES), outputCols=[f"{f}_ix" for f in FEATURES], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{f}_ix" for f in FEATURES],
        outputCols=[f"{f}_vec" for f in FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{f}_vec" for f in FEATURES], outputCol="features")
    label = StringIndexerModel.from_labels(labels, "label_text", "label", handleInvalid="keep")
    lr = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=100,
        weightCol="reports",
    )
    return Pipeline(stages=[indexer, encoder, assembler, label, lr])


def category_classifier(
    df: DataFrame,
    out: str,
    train_years=tuple(str(y) for y in range(2003, 2017)),
    score_years=("2017", "2018"),
    reg_param: float = 0.5,
) -> DataFrame:
    """Train on ``train_years``, score ``score_years``; save model and metrics.

    The L2 penalty (which spares the intercepts) keeps place and time effects
    small unless the data supports them, so with weak features the model
    falls back to the training frequencies instead of fitting noise.

    Writes the latest copies' inputs to ``<out>/inputs``, so that they are worked out
    once, the fitted pipeline to ``<out>/model`` and one row of metrics to
    ``<out>/metrics``. Returns ``pd_id``, ``predicted_category`` and its
    ``probability`` for every scored report.
    """
    spark = df.sparkSession
    years = [*train_years, *score_years]
    model_inputs(df).where(F.col("the_year").isin(years)).write.mode("overwrite").parquet(
        f"{out}/inputs"
    )
    inputs = spark.read.parquet(f"{out}/inputs")
    examples = (
        inputs.where(F.col("the_year").isin(list(train_years)) & F.col("label_text").isNotNull())
        .groupBy("label_text", *FEATURES)
        .agg(F.count(F.lit(1)).cast("double").alias("reports"))
        # Every step of the fit runs a task per partition: no more of them than cores.
        .repartition(spark.sparkContext.defaultParallelism)
        .persist()
    )
    try:
        priors = _label_shares(examples)
        labels = [label for label, _ in priors]  # training categories, by index
        model = _pipeline(reg_param, labels).fit(examples)
    finally:
        examples.unpersist()
    model.write().overwrite().save(f"{out}/model")

    label_names = F.array(*[F.lit(x) for x in labels])
    scored = model.transform(inputs.where(F.col("the_year").isin(list(score_years))))
    known = F.slice(vector_to_array("probability"), 1, len(labels))
    scored = scored.select("pd_id", "label_text", "label", known.alias("p"))
    best = F.array_max("p")
    place = F.col("label").cast("int")  # beyond the end for other categories
    shares = F.array(*[F.lit(share) for _, share in priors])
    scored.select(
        "pd_id",
        "label_text",
        F.element_at(label_names, F.array_position("p", best).cast("int")).alias(
            "predicted_category"
        ),
        best.alias("probability"),
        F.coalesce(F.get("p", place), F.lit(0.0)).alias("p_true"),
        F.coalesce(F.get(shares, place), F.lit(0.0)).alias("prior"),
    ).write.mode("overwrite").parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    _write_metrics(predictions, labels[0], f"{out}/metrics")
    return predictions.select("pd_id", "predicted_category", "probability")


def _label_shares(examples: DataFrame) -> list[tuple[str, float]]:
    """Each training category's share of the reports, the most frequent first."""
    counts = examples.groupBy("label_text").agg(F.sum("reports").alias("n"))
    rows = counts.orderBy(F.desc("n"), "label_text").collect()
    total = sum(row["n"] for row in rows)
    return [(row["label_text"], row["n"] / total) for row in rows]


def _write_metrics(predictions: DataFrame, most_frequent: str, path: str) -> None:
    """Accuracy and log loss of the model and of the training-frequency baseline."""

    def loss(p: str) -> F.Column:
        return F.avg(-F.log(F.greatest(F.col(p), F.lit(EPSILON))))

    label = F.col("label_text")
    predictions.where(label.isNotNull()).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg((F.col("predicted_category") == label).cast("double")).alias("accuracy"),
        loss("p_true").alias("log_loss"),
        F.avg((label == F.lit(most_frequent)).cast("double")).alias("baseline_accuracy"),
        loss("prior").alias("baseline_log_loss"),
    ).write.mode("overwrite").parquet(path)
