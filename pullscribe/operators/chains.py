"""Traverse chains of linked rows by pointer jumping, using O(log n) joins.

``links`` has one row per ``node`` with its ``successor``, which is null at the end of a chain.
Chains may merge but must not contain cycles. Each iteration replaces a node's successor with its
successor's successor, doubling the distance covered.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pullscribe.operators.keyed import look_up
from pullscribe.sources.scratch import materialize


def find_chain_ends(links: DataFrame) -> DataFrame:
    """For each ``node``, find the ``last_node`` of its chain and the ``length`` in nodes."""
    paths = links.select(
        "node",
        F.col("node").alias("last_node"),
        F.lit(1).cast("bigint").alias("length"),
        "successor",
    )
    is_active = F.col("successor").isNotNull()
    finished: list[DataFrame] = []
    while True:
        paths, has_converged = _checkpoint_iteration(paths, is_active)
        finished.append(paths.filter(~is_active))
        if has_converged:
            return reduce(DataFrame.unionByName, finished).drop("successor")
        # Finished nodes are not rewritten, but can still be successors of active nodes.
        all_paths = reduce(DataFrame.unionByName, finished[:-1], paths)
        paths = _join_successors(paths.filter(is_active), all_paths).select(
            "node",
            "onward.last_node",
            (F.col("length") + F.col("onward.length")).alias("length"),
            "onward.successor",
        )


def find_reachable_nodes(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes``, including the start nodes."""
    is_active = F.col("visited") & F.col("successor").isNotNull()
    pointers = links.select("node", "successor", F.lit(False).alias("visited"))
    frontier = start_nodes
    reachable: list[DataFrame] = []
    while True:
        frontier_nodes = frontier.select("node").distinct()
        reachable.append(frontier_nodes)
        pointers = pointers.join(
            frontier_nodes.withColumn("arrived", F.lit(True)), "node", "left"
        )
        visited = F.coalesce("arrived", "visited").alias("visited")
        pointers, has_converged = _checkpoint_iteration(
            pointers.select("node", "successor", visited), is_active
        )
        if has_converged:
            return reduce(DataFrame.unionByName, reachable).distinct()
        frontier = pointers.filter(is_active).select(F.col("successor").alias("node"))
        pointers = _join_successors(pointers.dropna(), pointers).select(
            "node", "onward.successor", "visited"
        )


def _join_successors(nodes: DataFrame, all_nodes: DataFrame) -> DataFrame:
    successors = all_nodes.select(
        F.col("node").alias("successor"),
        F.struct(all_nodes.drop("node").columns).alias("onward"),
    )
    return look_up(nodes, successors, ["successor"])


def _checkpoint_iteration(
    nodes: DataFrame, is_active: Column
) -> tuple[DataFrame, bool]:
    """Materialize ``nodes`` to truncate lineage. Return the result and whether no row is active."""
    observation = Observation()
    metrics = F.count_if(is_active).alias("open"), F.count_if(
        F.isnull("successor")
    ).alias("ended")
    checkpointed = materialize(nodes.observe(observation, *metrics), "chains")
    # In an acyclic graph, at least one node reaches the end of its chain in every iteration.
    if observation.get["open"] and not observation.get["ended"]:
        raise ValueError("the links contain a loop")
    return checkpointed, not observation.get["open"]
