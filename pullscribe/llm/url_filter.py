"""Classify URLs by rules, falling back to trust and distrust propagated over the host link graph.

Rules provide the seed scores: a host's initial trust and distrust are the fractions of its
rule-matched pages that are allowed and blocked. Trust propagates along links by personalised
PageRank, since good hosts seldom link to bad ones. Distrust propagates along reversed links, so it
penalises hosts that link to a blocked host, and a blocked host cannot penalise another by linking
to it. Each host is then classified by thresholds on the two scores.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.llm import waves
from pullscribe.llm.columns import ascii_lower, text_or_empty
from pullscribe.operators.keyed import look_up
from pullscribe.sources.scratch import cached, materialize

ALLOW, BLOCK = "allow", "block"

# Trust and distrust each have their own copy of the graph, the second with its edges reversed.
_TRUST, _DISTRUST = range(waves.NUM_GRAPHS)
# Captures the host of an absolute or scheme-relative href. Other links point to the same host.
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Propagation settings and blocking thresholds. A fully blocked seed has a distrust of 1."""

    damping: float = 0.85
    # Maximum gap between a score and its converged value, as a fraction of ``min_distrust``.
    tolerance: float = 0.01
    min_distrust: float = 0.1
    # A host is blocked only if its distrust exceeds this multiple of its trust.
    margin: float = 2.0

    def __post_init__(self) -> None:
        if not (
            0 <= self.damping < 1 and 0 < self.tolerance < 1 and self.min_distrust > 0
        ):
            raise ValueError(
                "need 0 <= damping < 1, 0 < tolerance < 1 and min_distrust > 0"
            )

    def blocks(self, trust: Column, distrust: Column) -> Column:
        """Return whether a host with these scores is blocked."""
        return (distrust >= self.min_distrust) & (distrust > self.margin * trust)


def _extract_host() -> Column:
    return ascii_lower(F.regexp_extract(text_or_empty("url"), "://([^/?#]*)", 1))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each page's ``host``, ``path``, longest matching ``rule`` and its ``verdict``."""
    path = F.regexp_extract(text_or_empty("url"), "://[^/?#]*([^?#]*)", 1)
    parsed_urls = pages.select(
        "page_id", _extract_host().alias("host"), path.alias("path")
    )
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r), reverse=True):
        matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = best_match.when(
            matches_host & F.col("path").startswith(rule.path), rule_struct
        )
    return parsed_urls.withColumn("choice", best_match).select(
        *parsed_urls.columns, "choice.*"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``source`` to ``target`` host links, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all(text_or_empty("html"), F.lit(_LINK_HOST_PATTERN), 1)
    )
    return (
        pages.select(
            _extract_host().alias("source"), F.explode(targets).alias("target")
        )
        .withColumn("target", ascii_lower(F.col("target")))
        .filter((F.col("source") != F.col("target")) & (F.col("source") != ""))
        .distinct()
    )


def _build_indexed_graphs(
    links: DataFrame, seeds: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the host IDs (``number``), and the edges and initial residuals of both graphs."""
    linked_hosts = links.select(F.explode(F.array("source", "target")).alias("host"))
    hosts = linked_hosts.union(seeds.select("host")).distinct()
    hosts = materialize(
        hosts.withColumn("number", F.monotonically_increasing_id()), "hosts"
    )
    edges = links
    for endpoint in ("source", "target"):
        edges = look_up(
            edges,
            hosts.toDF(endpoint, f"{endpoint}_number"),
            [endpoint],
            "inner",
            like=links,
        )
    edges = materialize(
        edges.select("source_number", "target_number"), "numbered-links"
    )
    source, target, host_id = map(F.col, [*edges.columns, "number"])
    forward_edges = edges.select(
        _encode_node_id(source, _TRUST), _encode_node_id(target, _TRUST)
    )
    reverse_edges = edges.select(
        _encode_node_id(target, _DISTRUST), _encode_node_id(source, _DISTRUST)
    )
    seed_scores = F.stack(
        F.lit(2),
        _encode_node_id(host_id, _TRUST),
        "trust",
        _encode_node_id(host_id, _DISTRUST),
        "distrust",
    )
    initial_residuals = seeds.join(hosts, "host").select(
        seed_scores.alias("node", "wave")
    )
    return (
        hosts,
        forward_edges.union(reverse_edges).toDF("node", "target"),
        initial_residuals,
    )


def _encode_node_id(host_id: Column, graph_id: int) -> Column:
    return host_id * waves.NUM_GRAPHS + graph_id


def _decode_host_id(node: Column) -> Column:
    return F.call_function("div", node, F.lit(waves.NUM_GRAPHS))


def _aggregate_scores_by_host(
    node_values: DataFrame, hosts: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate each node's ``value`` into per-host ``trust`` and ``distrust``, floored at 0."""
    node = F.col("node")
    values_by_graph = [
        F.when(waves.get_graph_id(node) == graph_id, F.col("value"))
        for graph_id in (_TRUST, _DISTRUST)
    ]
    return (
        node_values.filter(node >= 0)
        .withColumn("number", _decode_host_id(node))
        .join(hosts, "number", "left_semi")
        .groupBy("number")
        .agg(*[F.greatest(agg_func(value), F.lit(0.0)) for value in values_by_graph])
        .toDF("number", "trust", "distrust")
    )


def _filter_undecided_hosts(
    hosts: DataFrame, state: waves.Spread, config: PropagationConfig
) -> DataFrame:
    """Return the hosts whose verdict could still change with further propagation."""
    scores = _aggregate_scores_by_host(state.arrived(), hosts, F.sum)
    bounds = _aggregate_scores_by_host(state.bounds(), hosts, F.max).toDF(
        "number", "more_trust", "more_distrust"
    )
    trust = F.col("trust")
    distrust = F.col("distrust")
    blocked_best_case = config.blocks(
        trust + F.col("more_trust"), distrust - F.col("more_distrust")
    )
    blocked_worst_case = config.blocks(
        trust - F.col("more_trust"), distrust + F.col("more_distrust")
    )
    undecided = scores.join(bounds, "number").filter(
        blocked_best_case != blocked_worst_case
    )
    return materialize(undecided.select("number"), "open-hosts")


def propagate_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Propagate ``trust`` and ``distrust`` from seed hosts and return both for every host reached.

    A score is the sum of a host's per-hop :mod:`residuals <pullscribe.llm.waves>`: first its seed
    weight, then ``damping`` times each neighbour's previous residual, divided by that neighbour's
    out-degree. Mass that reaches a host without outgoing edges is not redistributed.

    Iteration stops when the remaining mass is within the tolerance and cannot change any host's
    verdict, so verdicts match the fully converged result regardless of the number of seeds. A host
    whose verdict is final is not checked again.
    """
    links = materialize(links, "host-links")
    if links.isEmpty():
        return materialize(seeds, "host-totals")
    hosts, edges, initial_residuals = _build_indexed_graphs(links, seeds)
    with cached(waves.link_lists(edges, config.damping)) as adjacency:
        state, undecided = (
            waves.Spread.start(initial_residuals, adjacency, config.damping),
            hosts,
        )
        while max(state.to_come) > config.tolerance * config.min_distrust:
            state = state.advance()
        while not (
            undecided := _filter_undecided_hosts(undecided, state, config)
        ).isEmpty():
            state = state.advance()
    scores = hosts.join(
        _aggregate_scores_by_host(state.arrived(), hosts, F.sum), "number"
    )
    return materialize(scores.drop("number"), "host-totals")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host scores.

    The longest matching rule applies, and block rules win ties. If no rule matches, the host's
    scores determine the verdict, which defaults to allow. A ``url`` that is null or lacks ``://``
    has an empty host and path and is allowed. All of ``html`` is searched for links, and a null
    value yields none. Null IDs and duplicate rows are preserved, other columns are ignored, and
    empty input returns an empty result.
    """
    rule_results = apply_rules(pages, rules)
    block_rate = F.avg((F.col("verdict") == BLOCK).cast("double"))
    seeds = (
        rule_results.dropna(subset=["rule"])
        .groupBy("host")
        .agg((1 - block_rate).alias("trust"), block_rate.alias("distrust"))
    )
    scores = propagate_scores(extract_host_links(pages), seeds, config)
    is_blocked_by_score = config.blocks(F.col("trust"), F.col("distrust"))
    return (
        look_up(rule_results, scores, ["host"])
        .fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict",
            F.coalesce("verdict", F.when(is_blocked_by_score, BLOCK).otherwise(ALLOW)),
        )
        .select(*rule_results.columns, "trust", "distrust")
    )
