"""Tests that the `measured` helper used by other tests collects metrics from every stage."""

from tests.support import measured


def test_metrics_are_complete_with_more_than_a_thousand_stages(spark):
    rdd = spark.range(10, numPartitions=1).rdd
    for _ in range(40):
        rdd = rdd.repartition(1)
    # Each count() job has 41 stages; every job after the first skips 40 of them.
    with measured(spark) as metrics:
        counts = [rdd.count() for _ in range(30)]
    assert (counts, metrics["jobs"], metrics["rows_read"]) == ([10] * 30, 30, 10)
