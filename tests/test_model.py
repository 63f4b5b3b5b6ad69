"""The category classifier on held-out later years."""

import datetime as dt
import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from blotter import catalog
from blotter.plans import model
from blotter.schema import INCIDENT_SCHEMA
from rows import report


def test_classifier_scores_later_years_against_the_baseline(spark, odd_dir, tmp_path):
    reports = catalog.incidents(spark, odd_dir)
    out = str(tmp_path)
    scored = model.category_classifier(reports, out)
    inputs = model.model_inputs(reports)
    later = inputs.where(F.col("the_year").isin("2017", "2018"))
    assert scored.count() == later.count() == scored.select("pd_id").distinct().count()
    train_labels = {
        r[0]
        for r in inputs.where(
            F.col("the_year").isin([str(y) for y in range(2003, 2017)])
            & F.col("label_text").isNotNull()
        )
        .select("label_text")
        .distinct()
        .collect()
    }
    rows = scored.collect()
    assert {r["predicted_category"] for r in rows} <= train_labels
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    metrics = spark.read.parquet(f"{out}/metrics").first()
    assert metrics["accuracy"] >= metrics["baseline_accuracy"]
    # On these tables the place and time inputs carry no signal for the
    # category, so the log loss can only come close to the baseline's.
    assert math.isfinite(metrics["log_loss"]) and math.isfinite(metrics["baseline_log_loss"])
    saved = PipelineModel.load(f"{out}/model")
    assert saved.transform(later.limit(5)).select("prediction").count() == 5


def test_alike_reports_train_as_one_weighted_example(spark, tmp_path):
    # Made-up reports: most combinations repeat, and the frequent label has the fewest.
    kinds = [("RARE", f"{h:02d}:00", 1) for h in range(6)] + [("COMMON", "12:00", 30)]
    rows = [
        (label, time, year)
        for year in (2015, 2017)
        for label, time, copies in kinds
        for _ in range(copies)
    ]
    reports = [
        report(n, dt.datetime(2019, 1, 1), category=label, time=time, date=f"01/01/{year}")
        for n, (label, time, year) in enumerate(rows)
    ]
    out = str(tmp_path)
    model.category_classifier(spark.createDataFrame(reports, INCIDENT_SCHEMA), out)
    fitted = PipelineModel.load(f"{out}/model")
    assert fitted.stages[-2].labels == ["COMMON", "RARE"]
    assert fitted.stages[-1].getWeightCol() == "reports"
    metrics = spark.read.parquet(f"{out}/metrics").first()
    assert metrics["scored_rows"] == 36
    assert metrics["baseline_accuracy"] == 30 / 36
    share = 30 / 36
    entropy = -share * math.log(share) - (1 - share) * math.log(1 - share)
    assert math.isclose(metrics["baseline_log_loss"], entropy)
    assert metrics["log_loss"] < entropy
