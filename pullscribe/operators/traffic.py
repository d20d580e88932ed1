"""Measure peak API load and request volume spikes on the hosting service."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pullscribe.operators.ordered import find_running_sum_peak
from pullscribe.operators.requests import has_repository_and_ref
from pullscribe.sources.scratch import materialize

_BASELINE_DAYS = 7


def find_call_peaks(
    resolved: DataFrame, period: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count each owner's API calls in total and in its busiest rolling ``period``.

    A success makes two calls (lookup and post) and a failure makes one. A request without a
    repository or ref makes none. Calls are added to a running sum when made and subtracted one
    period later, which is exact to the microsecond and avoids a per-owner sliding window.
    """
    call_count = F.when(F.col("error_code").isNull(), 2).otherwise(1)
    api_calls = resolved.filter(has_repository_and_ref()).select(
        "owner", "requested_at", call_count.alias("calls")
    )
    increment = F.struct(
        F.col("requested_at").alias("at"), F.col("calls").alias("step")
    )
    decrement = F.struct(
        (F.col("requested_at") + period).alias("at"), (-F.col("calls")).alias("step")
    )
    deltas = (
        api_calls.select("owner", F.inline(F.array(increment, decrement)))
        .groupBy("owner", "at")
        .agg(
            F.sum("step").alias("step"),
            F.sum(F.greatest("step", F.lit(0))).alias("total_calls"),
        )
    )
    peaks = find_running_sum_peak(
        materialize(deltas, "steps"), ["owner"], "at", "step", ["total_calls"]
    )
    return peaks.select(
        "owner", "total_calls", F.col("peak").alias("peak_calls"), "peak_at"
    )


def find_volume_spikes(
    requests: DataFrame, min_requests: int = 20, factor: int = 5
) -> DataFrame:
    """Find days when a repository's request count exceeds ``factor`` times its prior 7-day mean.

    Days without requests count as zero. The table's first week has no baseline and is excluded.
    """
    daily_counts = requests.groupBy(
        "repository", F.to_date("requested_at").alias("request_day")
    ).agg(F.count("*").alias("requests"))
    first_day = requests.agg(F.to_date(F.min("requested_at"))).scalar()
    baseline_window = (
        Window.partitionBy("repository")
        .orderBy(F.unix_date("request_day"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    count = F.col("requests")
    baseline_total = F.col("earlier")
    return (
        daily_counts.filter(F.col("repository") != "")
        .withColumn("earlier", F.coalesce(F.sum(count).over(baseline_window), F.lit(0)))
        .filter(
            (count >= min_requests) & (count * _BASELINE_DAYS > baseline_total * factor)
        )
        .filter(F.datediff("request_day", first_day) >= _BASELINE_DAYS)
        .select(
            "repository",
            "request_day",
            count,
            (baseline_total / _BASELINE_DAYS).alias("baseline"),
        )
    )
