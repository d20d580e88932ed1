"""Approximate and ML queries. These have no SQL equivalent; tests check error bounds instead."""

from pyspark.sql import DataFrame, SparkSession

from pullscribe.jobs.comments import sketch_subjects, get_sketches_table
from pullscribe.jobs.learning import backtest_forecast, train_post_risk
from pullscribe.models import volume
from pullscribe.models.templates import summarize_templates
from pullscribe.operators.sketches import (
    estimate_hot_targets,
    estimate_lookup_latency,
    estimate_subjects,
)
from pullscribe.sources.scratch import new_scratch_path
from pullscribe.sources.tables import load_table, table_path


def approx_commented_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct commented pull requests per day, week and overall from daily sketches."""
    sketches_path = new_scratch_path(spark, "sketches")
    sketch_subjects(spark, table_path(data_dir, "stored_comments"), sketches_path)
    return estimate_subjects(get_sketches_table(spark, sketches_path).read())


def approx_lookup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency of live lookups."""
    requests_df = load_table(spark, data_dir, "comment_requests")
    return estimate_lookup_latency(
        requests_df, load_table(spark, data_dir, "lookup_responses")
    )


def approx_hot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy-hitter (repository, ref) pairs by share of all requests."""
    return estimate_hot_targets(load_table(spark, data_dir, "comment_requests"))


def forecast_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly request volume forecast on the last week, training on earlier weeks."""
    requests_path = table_path(data_dir, "comment_requests")
    return backtest_forecast(
        spark, requests_path, f"{new_scratch_path(spark, 'forecast')}/report"
    ).hours


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly request volume for the seven days after the latest request."""
    return volume.forecast_next_week(load_table(spark, data_dir, "comment_requests"))


def predict_post_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's posts for failure risk using a model trained on earlier weeks."""
    return train_post_risk(
        spark,
        table_path(data_dir, "comment_requests"),
        table_path(data_dir, "post_responses"),
        f"{new_scratch_path(spark, 'post-risk')}/model",
    ).scores


def discover_comment_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract message templates from the stored comments and summarize their usage."""
    return summarize_templates(load_table(spark, data_dir, "stored_comments"))
