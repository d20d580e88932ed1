"""Train, save and apply the models, and record their evaluation metrics."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pullscribe.models.post_risk import (
    Evaluation,
    RiskModel,
    extract_features,
    evaluate_on_last_week,
)
from pullscribe.models.volume import BacktestResult, backtest_last_week
from pullscribe.schemas import RESPONSES
from pullscribe.sources.folders import publish
from pullscribe.sources.tables import append_table, read_requests, read_table

log = logging.getLogger(__name__)


def _write_quality_report(
    spark: SparkSession, path: str, **metrics: float | None
) -> None:
    log.info("held-out quality: %s", metrics)
    columns = [
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    spark.range(1, numPartitions=1).select(columns).write.json(
        path, ignoreNullFields=False
    )


def backtest_forecast(
    spark: SparkSession, requests_path: str, report_path: str
) -> BacktestResult:
    """Forecast the last week from earlier weeks and write ``hours`` and ``quality`` reports."""
    backtest = backtest_last_week(read_requests(spark, requests_path))
    metrics = {
        "model_error": backtest.model_error,
        "baseline_error": backtest.baseline_error,
    }
    with publish(spark, report_path) as staging:
        backtest.hours.write.parquet(f"{staging}/hours")
        _write_quality_report(spark, f"{staging}/quality", **metrics)
    return backtest


def train_post_risk(
    spark: SparkSession, requests_path: str, responses_path: str, model_path: str
) -> Evaluation:
    """Train a model to predict failed posts and save it with its held-out ``quality`` report."""
    post_responses = read_table(spark, responses_path, RESPONSES)
    evaluation = evaluate_on_last_week(
        read_requests(spark, requests_path), post_responses
    )
    metrics = {
        "model_auc": evaluation.model_auc,
        "baseline_auc": evaluation.baseline_auc,
    }
    with publish(spark, model_path) as staging:
        evaluation.model.save(staging)
        _write_quality_report(spark, f"{staging}/quality", **metrics)
    return evaluation


def score_post_risk(
    spark: SparkSession, requests_path: str, model_path: str, scores_path: str
) -> int:
    """Score requests with a saved model, append the risk scores and return the row count."""
    scored = RiskModel.load(spark, model_path).score(
        extract_features(read_requests(spark, requests_path))
    )
    return append_table(scored.select("request_id", "risk"), scores_path)
