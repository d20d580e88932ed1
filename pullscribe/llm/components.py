"""Connected components by iterative graph contraction, with each step run as a Spark job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pullscribe.operators.keyed import look_up
from pullscribe.sources.scratch import materialize


def _replace_with_parent(
    df: DataFrame, parents: DataFrame, node_column: str, like: DataFrame
) -> DataFrame:
    joined = look_up(
        df, parents.withColumnRenamed("node", node_column), [node_column], like=like
    )
    return joined.withColumn(node_column, F.coalesce("parent", node_column)).drop(
        "parent"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list with columns ``a`` and ``b``.

    A component's id is its smallest node, which is omitted from the output. Each iteration
    contracts nodes into their smallest neighbour and relabels the edges. Node ids must be hashes:
    in random order, even a long path converges in a few iterations, and a star of any size in two.
    """
    ordered_endpoints = {
        "high": F.greatest("high", "low"),
        "low": F.least("high", "low"),
    }
    is_not_self_loop = F.col("high") != F.col("low")
    edges = input_edges.select(F.col("a").alias("high"), F.col("b").alias("low"))
    parent_mappings = []
    while True:
        edges = materialize(
            edges.withColumns(ordered_endpoints).filter(is_not_self_loop).distinct(),
            "edges",
        )
        if parent_mappings and edges.isEmpty():
            break
        parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        parent_mappings.append(parents)
        edges = _replace_with_parent(
            _replace_with_parent(edges, parents, "high", edges), parents, "low", edges
        )

    labels = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        unresolved = parents.withColumnRenamed("parent", "stop")
        resolved = _replace_with_parent(
            unresolved, labels, "stop", unresolved
        ).withColumnRenamed("stop", "parent")
        remaining_labels = labels.join(parents, "node", "left_anti")
        labels = materialize(resolved.unionByName(remaining_labels), "components")
    return labels.select("node", F.col("parent").alias("component"))
