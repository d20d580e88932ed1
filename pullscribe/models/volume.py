"""Forecast hourly request volume from its daily and weekly seasonality."""

from dataclasses import dataclass, replace
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pullscribe.functions.times import epoch
from pullscribe.sources.scratch import materialize

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# An hour is an outlier (spike or outage) if it deviates from its hour-of-week median by more than
# this many Poisson standard deviations plus this fraction of the median, which allows for growth.
_OUTLIER_DEVIATIONS = 3
_OUTLIER_SHARE = 0.15
# A day gets full weight if it reaches this fraction of its weekday's recent log volume.
_ACTIVE_SHARE = 0.5
# Weekly exponential decay factors for the seasonal profile and for the level.
_SEASONAL_DECAY = 0.85
_LEVEL_DECAY = 0.3
_EPSILON = 1e-9


@dataclass(frozen=True)
class SeasonalModel:
    """Expected counts per hour of the week as of hour ``midpoint``, with an hourly growth rate."""

    levels: list[float]
    midpoint: float
    growth: float

    def predict(self, hour: Column) -> Column:
        """Return the expected request count for ``hour``, given in hours since the epoch."""
        level = F.get(
            F.lit(self.levels), F.pmod(hour, F.lit(HOURS_PER_WEEK)).cast("int")
        )
        return level * F.greatest(1 + self.growth * (hour - self.midpoint), F.lit(0.0))


@dataclass(frozen=True)
class BacktestResult:
    """A week of ``actual`` and ``predicted`` counts, with mean absolute errors (None if no data)."""

    hours: DataFrame
    model_error: float | None
    baseline_error: float | None


def count_hourly_requests(requests: DataFrame, min_hours: int = 0) -> DataFrame:
    """Return the ``actual`` request count per epoch ``hour`` over the days the requests span.

    A range shorter than ``min_hours`` is padded at the start with zero counts.
    """
    hour = F.unix_date(F.to_date("requested_at")) * HOURS_PER_DAY + F.hour(
        "requested_at"
    )
    counts = requests.groupBy(hour.alias("hour")).agg(F.count("*").alias("actual"))
    counts = materialize(counts, "hours")
    first_hour, last_hour = counts.agg(F.min("hour"), F.max("hour")).first()
    start = end = 0
    if first_hour is not None:
        end = (last_hour // HOURS_PER_DAY + 1) * HOURS_PER_DAY
        start = min(first_hour // HOURS_PER_DAY * HOURS_PER_DAY, end - min_hours)
    calendar = requests.sparkSession.range(start, end).toDF("hour")
    return calendar.join(counts, "hour", "left").fillna(0, ["actual"])


def fit_seasonal_model(hourly_counts: DataFrame) -> SeasonalModel:
    """Fit a seasonal model to full days of hourly counts. With no data, the model predicts zero.

    The seasonal profile is fitted on all days, weighted by activity, so an isolated early request
    or a long idle start does not flatten it. The level tracks the most recent weeks regardless of
    activity. Spark aggregates the history to one row per hour of the week, at most 168 rows.
    """
    history = materialize(_add_hourly_weights(hourly_counts), "hours")
    profile = _fit_seasonal_profile(history)
    recency = F.pow(_LEVEL_DECAY, F.col("age"))
    observed = F.col("activity") * F.col("calm") + (1 - F.col("activity")) * F.least(
        "actual", "calm"
    )
    fitted = profile.predict(F.col("hour"))
    totals = _sum_by_hour_of_week(
        history, seen=recency * observed, fitted=recency * fitted
    ).sum()
    scale = totals.seen / totals.fitted if totals.fitted > 0 else 0.0
    return replace(profile, levels=[float(level * scale) for level in profile.levels])


def _add_hourly_weights(hourly_counts: DataFrame) -> DataFrame:
    """Add ``age`` in weeks, daily ``activity``, ``weight`` and the outlier-adjusted count ``calm``.

    Outliers are replaced with the weighted median for their hour of the week, so a spike from one
    runaway workflow does not carry into next week's forecast.
    """
    hour = F.col("hour")
    actual = F.col("actual")
    median = F.col("usual")
    window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    by_day = window.partitionBy(F.floor(hour / HOURS_PER_DAY))
    by_hour_of_week = window.partitionBy("cell")
    decay = F.pow(_SEASONAL_DECAY, F.col("age"))
    volume = F.col("busy") + _EPSILON
    recent_volume = F.sum(decay * volume * volume).over(by_hour_of_week) / F.sum(
        decay * volume
    ).over(by_hour_of_week)
    activity = F.least(volume / (_ACTIVE_SHARE * recent_volume), F.lit(1.0)) ** 4
    frequency = F.ceil(1e6 * F.col("weight"))
    tolerance = _OUTLIER_DEVIATIONS * F.sqrt(median + 1) + _OUTLIER_SHARE * median
    return (
        hourly_counts.withColumn("cell", F.pmod(hour, F.lit(HOURS_PER_WEEK)))
        .withColumn(
            "age", F.floor((F.max(hour).over(by_hour_of_week) - hour) / HOURS_PER_WEEK)
        )
        # Use a log scale so a single spike does not make the other days look inactive.
        .withColumn("busy", F.sum(F.log1p(actual)).over(by_day))
        .withColumn("activity", activity)
        .withColumn("weight", decay * F.col("activity"))
        .withColumn("usual", F.percentile(actual, 0.5, frequency).over(by_hour_of_week))
        .withColumn(
            "calm", F.when(F.abs(actual - median) > tolerance, median).otherwise(actual)
        )
    )


def _sum_by_hour_of_week(history: DataFrame, **exprs: Column) -> pd.DataFrame:
    """Sum each expression by hour of the week, in a fixed order for bitwise reproducibility."""
    sorted_df = history.repartition("cell").sortWithinPartitions("cell", "hour")
    sums = sorted_df.groupBy("cell").agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    return pd.DataFrame(sorted(sums.collect()), columns=sums.columns)


def _fit_seasonal_profile(history: DataFrame) -> SeasonalModel:
    weight = F.col("weight")
    clean_count = F.col("calm")
    age_hours = F.col("age") * HOURS_PER_WEEK
    sums = _sum_by_hour_of_week(
        history,
        weeks=weight,
        level=weight * clean_count,
        hour=weight * F.col("hour"),
        before=weight * age_hours,
        level_square=weight * clean_count * clean_count,
        before_square=weight * age_hours * age_hours,
        product=weight * age_hours * clean_count,
    )
    stats = sums.div(sums.weeks, axis=0).assign(cell=sums.cell, weeks=sums.weeks)
    if not stats.level.any():
        return SeasonalModel([0.0] * HOURS_PER_WEEK, 0.0, 0.0)
    stats["level_variance"] = stats.level_square - stats.level**2
    stats["hour_variance"] = (stats.before_square - stats.before**2).clip(lower=0)
    stats["covariance"] = stats.before * stats.level - stats["product"]

    # Overdispersion: the ratio of week-to-week variance to the variance of Poisson counts.
    poisson_ss = (stats.level * (stats.weeks - 1).clip(lower=0)).sum()
    dispersion = (
        max((stats.level_variance * stats.weeks).sum() / poisson_ss, 1)
        if poisson_ss
        else 1
    )
    growth = _estimate_trend(stats, dispersion)
    midpoint = np.average(stats.hour, weights=stats.weeks)
    stats["level"] *= np.maximum(1 + growth * (midpoint - stats.hour), 0)
    return SeasonalModel(
        _smooth_levels(stats, dispersion).tolist(), float(midpoint), float(growth)
    )


def _estimate_trend(stats: pd.DataFrame, dispersion: float) -> float:
    """Estimate one relative slope for all hours of the week, shrunk towards zero when noisy."""
    information = (stats.weeks * stats.level * stats.hour_variance).sum()
    slope = (stats.weeks * stats.covariance).sum() / information if information else 0.0
    return slope * (1 - dispersion / (dispersion + slope**2 * information))


def _smooth_levels(stats: pd.DataFrame, dispersion: float) -> np.ndarray:
    """Shrink levels towards daily level times hourly share, as far as noise explains the residuals."""
    observed, weights = (
        stats[name].to_numpy().reshape(-1, HOURS_PER_DAY) for name in ("level", "weeks")
    )
    daily_profile = observed.mean(axis=0)
    separable = np.outer(observed.mean(axis=1), daily_profile) / max(
        observed.mean(), _EPSILON
    )
    residual_ss = np.sum(weights * (observed - separable) ** 2) / max(
        observed.mean(), _EPSILON
    )
    expected_ss = dispersion * (len(observed) - 1) * (HOURS_PER_DAY - 1)
    residual_weight = (
        1 - expected_ss / residual_ss if residual_ss > expected_ss else 0.0
    )
    # Weekdays missing from a short history fall back to the average daily profile.
    levels = np.tile(daily_profile, HOURS_PER_WEEK // HOURS_PER_DAY)
    levels[stats.cell] = (separable + residual_weight * (observed - separable)).ravel()
    return levels


def backtest_last_week(requests: DataFrame) -> BacktestResult:
    """Evaluate the model on the last seven calendar days after training on all earlier days.

    The seasonal naive baseline uses the count from the same hour one week earlier.
    """
    hourly_counts = count_hourly_requests(requests, min_hours=HOURS_PER_WEEK)
    hour = F.col("hour")
    is_test = hour > F.lit(hourly_counts.agg(F.max(hour) - HOURS_PER_WEEK).first()[0])
    model = fit_seasonal_model(hourly_counts.where(~is_test))
    by_hour_of_week = Window.partitionBy(F.pmod(hour, F.lit(HOURS_PER_WEEK))).orderBy(
        hour
    )
    test_df = (
        hourly_counts.withColumn(
            "baseline", F.lag("actual", default=0).over(by_hour_of_week)
        )
        .where(is_test)
        .withColumns(
            {"hour_start": _hour_to_timestamp(hour), "predicted": model.predict(hour)}
        )
    )
    errors = [
        F.avg(F.abs(F.col(name) - F.col("actual")))
        for name in ("predicted", "baseline")
    ]
    return BacktestResult(
        test_df.select("hour_start", "actual", "predicted"),
        *test_df.agg(*errors).first()
    )


def forecast_next_week(requests: DataFrame) -> DataFrame:
    """Return ``predicted`` hourly request counts for the seven days after the latest request date."""
    hourly_counts = count_hourly_requests(requests)
    hour, last_hour = F.col("hour"), F.max("hour")
    horizon = hourly_counts.agg(
        F.explode(F.sequence(last_hour + 1, last_hour + HOURS_PER_WEEK)).alias("hour")
    )
    return horizon.select(
        _hour_to_timestamp(hour).alias("hour_start"),
        fit_seasonal_model(hourly_counts).predict(hour).alias("predicted"),
    )


def _hour_to_timestamp(hour: Column) -> Column:
    return epoch() + F.lit(timedelta(hours=1)) * hour
