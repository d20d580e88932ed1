"""Compute personalised PageRank on two graphs at once, as a sum of per-hop residuals.

Each hop damps every node's residual (the ``wave`` column) and distributes it evenly among the
node's targets. The adjacency lists are partitioned once, so a hop shuffles only numeric values.
A *pass* runs several hops in one query plan and materialises the result.

Propagation is linear, so it converges to the same scores when resumed from any residual of a pass,
or from any combination of them whose weights sum to 1. Each pass resumes from the minimum-norm
combination (reduced rank extrapolation; Sidi, "Vector extrapolation methods with applications to
solution of large systems of equations and to PageRank computations", 2008). This cancels the
components that decay most slowly, such as those caused by cycles through a hub.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.operators.keyed import look_up
from pullscribe.session import get_shuffle_partitions
from pullscribe.sources.scratch import materialize

# Node IDs start at 0, and a node's ID modulo this value is its graph ID.
NUM_GRAPHS = 2
# Adjacency lists are split at about this size, so a hub's edges are spread over many tasks.
LINKS_PER_LIST = 4096
HOPS_PER_PASS = 8


def get_graph_id(node: Column) -> Column:
    """Return the ID of the graph that a node belongs to."""
    return F.pmod(node, F.lit(NUM_GRAPHS))


def link_lists(edges: DataFrame, damping: float) -> DataFrame:
    """Build adjacency lists from (``node``, ``target``) edges.

    All ``targets`` in a row have the same edge weight, ``share``. A hub's edges are routed through
    virtual relay nodes with negative IDs, one per list.
    """
    out_degree = F.col("count")
    list_size = F.size("targets")
    hubs = materialize(
        edges.groupBy("node").count().filter(out_degree > LINKS_PER_LIST), "hubs"
    )
    adjacency = (
        look_up(edges, hubs, ["node"])
        .withColumn(
            "list", F.pmod(F.xxhash64("target"), F.ceil(out_degree / LINKS_PER_LIST))
        )
        .groupBy("node", "list", "count")
        .agg(F.collect_list("target").alias("targets"))
    )
    relay_id = get_graph_id(F.col("node")) - NUM_GRAPHS * (
        F.monotonically_increasing_id() + 1
    )
    adjacency = materialize(adjacency.withColumn("relay", relay_id), "link-lists")
    direct_lists = adjacency.filter(out_degree.isNull())
    hub_lists = adjacency.filter(out_degree.isNotNull())
    return (
        direct_lists.select("node", "targets", (damping / list_size).alias("share"))
        .union(
            hub_lists.select("node", F.array("relay"), damping * list_size / out_degree)
        )
        .union(hub_lists.select("relay", "targets", 1.0 / list_size))
        .repartition(get_shuffle_partitions(edges.sparkSession), "node")
    )


def _propagate_one_hop(nodes: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add a column with the next hop's residual, which is null for nodes that receive nothing."""
    _, *residual_columns = nodes.columns
    destinations = F.concat(F.array("node"), F.coalesce("targets", F.array()))
    is_source = F.col("way") == 0
    contribution = F.when(~is_source, F.col(residual_columns[-1]) * F.col("share"))
    return (
        nodes.hint("shuffle_hash")
        .join(adjacency, "node", "left")
        .select(
            *residual_columns, "share", F.posexplode(destinations).alias("way", "node")
        )
        .filter(is_source | contribution.isNotNull())
        .groupBy("node")
        .agg(
            # A hub has one row per relay, so its earlier residuals must be deduplicated.
            *[
                F.max(F.when(is_source, F.col(name))).alias(name)
                for name in residual_columns
            ],
            F.sum(contribution).alias(f"wave_{len(residual_columns)}"),
        )
    )


def _sum_by_graph(nodes: DataFrame, exprs: Sequence[str]) -> np.ndarray:
    """Sum each SQL expression per graph."""
    sums = np.zeros((NUM_GRAPHS, len(exprs)))
    by_graph = nodes.groupBy(get_graph_id(F.col("node")))
    for graph_id, *values in by_graph.agg(
        *[F.expr(f"sum({expr})") for expr in exprs]
    ).collect():
        sums[graph_id] = values
    return sums


def smallest_mix(products: np.ndarray) -> np.ndarray:
    """Given a Gram matrix, return weights summing to 1 that minimise the combined vector's norm."""
    norms = np.sqrt(products.diagonal())
    if not norms.all():
        return np.eye(len(norms))[-1]
    # Later residuals are nearly parallel, so the system would be singular without the ridge term.
    cosines = products / norms / norms[:, None] + 1e-13 * np.eye(len(norms))
    scales = norms.min() / norms
    weights = np.linalg.solve(cosines, scales) * scales
    return weights / weights.sum()


def _weighted_sum_sql(names: Sequence[str], weights: np.ndarray) -> str:
    """Build SQL for a weighted sum of the named columns, with one row of weights per graph."""
    # Unlike scalar literals, an array is not inlined by codegen, so passes reuse the generated code.
    weights_sql = (
        f"array({', '.join(f'{weight!r}D' for weight in weights.T.ravel().tolist())})"
    )
    indices = (
        f"int({NUM_GRAPHS * i} + pmod(node, {NUM_GRAPHS}))" for i in range(len(names))
    )
    return " + ".join(
        f"{name} * {weights_sql}[{index}]" for name, index in zip(names, indices)
    )


@dataclass(frozen=True)
class Spread:
    """Propagation state. Each completed pass holds per-node score ``gain`` and residual ``wave``."""

    lists: DataFrame
    damping: float
    passes: tuple[DataFrame, ...] = ()
    # Per-graph upper bound on the total mass of the current residual and all later ones.
    to_come: tuple[float, ...] = ()
    # Whether the last hop reached no new node, so propagation stays within the last pass's nodes.
    is_closed: bool = False

    @classmethod
    def start(
        cls, initial_residuals: DataFrame, adjacency: DataFrame, damping: float
    ) -> "Spread":
        """Run one pass from each ``node``'s initial ``wave``.

        Extrapolation is skipped, so results for short paths are exact.
        """
        return cls(adjacency, damping)._pass(initial_residuals, mixes=False)

    def advance(self) -> "Spread":
        """Run another pass, extrapolating only if that leaves less residual mass than plain hops."""
        return self._pass(self.passes[-1], mixes=True)

    def arrived(self) -> DataFrame:
        """Return (``node``, ``value``) rows that sum to each node's current score."""
        *earlier_passes, last_pass = self.passes
        latest_values = last_pass.select("node", F.expr("gain + wave AS value"))
        return reduce(
            DataFrame.union,
            (df.select("node", "gain") for df in earlier_passes),
            latest_values,
        )

    def bounds(self) -> DataFrame:
        """Return (``node``, ``value``) rows whose per-node maximum bounds further score changes.

        A node receives at most the remaining mass times its largest incoming edge weight. A node
        without a row receives nothing.
        """
        adjacency = self.lists
        if self.is_closed:
            adjacency = adjacency.join(self.passes[-1], "node", "left_semi")
        remaining_mass = F.get(
            F.lit(list(self.to_come)), get_graph_id(F.col("node")).cast("int")
        )
        bound = (F.col("share") * remaining_mass).alias("value")
        return adjacency.select("targets", bound).select(
            F.explode("targets").alias("node"), "value"
        )

    def _pass(self, before: DataFrame, mixes: bool) -> "Spread":
        nodes = before.filter("wave != 0").select("node", F.col("wave").alias("wave_0"))
        for _ in range(HOPS_PER_PASS):
            nodes = _propagate_one_hop(nodes, self.lists)
        _, *names = nodes.columns
        nodes = nodes.withColumn("is_new", F.coalesce(*names[:-1]).isNull())
        nodes = materialize(nodes.fillna(0.0, names), "waves")

        weights = last_hop_weights = np.tile(np.eye(len(names))[-1], (NUM_GRAPHS, 1))
        if mixes:
            rows, columns = np.triu_indices(len(names))
            sums = _sum_by_graph(
                nodes, [f"{names[i]} * {names[j]}" for i, j in zip(rows, columns)]
            )
            products = np.zeros((NUM_GRAPHS, len(names), len(names)))
            products[:, rows, columns] = products[:, columns, rows] = sums
            weights = np.array([*map(smallest_mix, products)])
        exprs = [
            f"abs({_weighted_sum_sql(names, weights)})",
            f"abs({names[-1]})",
            "int(is_new)",
        ]
        extrapolated_mass, last_hop_mass, new_node_counts = _sum_by_graph(
            nodes, exprs
        ).T
        weights = np.where(
            (extrapolated_mass < last_hop_mass)[:, None], weights, last_hop_weights
        )

        # Each residual adds to the score in proportion to the total weight of the later residuals.
        gain_weights = 1 - weights.cumsum(axis=1)
        gain = _weighted_sum_sql(names[:-1], gain_weights[:, :-1])
        residual = _weighted_sum_sql(names, weights)
        return replace(
            self,
            passes=(
                *self.passes,
                nodes.selectExpr("node", f"{gain} AS gain", f"{residual} AS wave"),
            ),
            to_come=tuple(
                (
                    np.fmin(extrapolated_mass, last_hop_mass) / (1 - self.damping)
                ).tolist()
            ),
            is_closed=not new_node_counts.any(),
        )
