"""An exact n-gram Jaccard self-join that returns similar pairs (links) or connected components.

1. Convert texts to :mod:`shingle sets <pullscribe.llm.shingles>` and keep only their *cores*, the
   shingles shared with other sets.
2. Select sets that share a :mod:`PartEnum signature <pullscribe.llm.partenum>` as candidates.
3. Compare each candidate with its *anchor*, the most frequent leader of its signatures. This
   merges a group of near duplicates of any size at linear cost.
4. Find *hot* signatures, which still have many sets outside their largest group, as in templated
   text. Their sets are :mod:`partitioned and enumerated again <pullscribe.llm.crowds>` on the
   shingles in which they differ.
5. Fully verify the remaining signatures that span several groups, so no link between two groups is
   missed and no pair within a known group is ever listed.

The last step runs in *tiles*: one or two bounded-size blocks of sets that share such a signature
and are intersected by a matrix product. When an anchor has many blocks, the first few are tried
before the others, since one link is enough to join a group. To list all links, step 3 is skipped
and every tile is processed.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pullscribe.llm import arrays
from pullscribe.llm.columns import select_id_and_text
from pullscribe.llm.components import connected_components
from pullscribe.llm.crowd_search import SETS_PER_BLOCK
from pullscribe.llm.crowds import search_buckets, split_hot_buckets
from pullscribe.llm.partenum import PartEnum
from pullscribe.llm.shingles import (
    BUCKET_POSTINGS,
    assign_shingle_sets,
    count_shared_shingles,
    find_shared_shingles,
)
from pullscribe.operators.keyed import look_up, prefilter_by_keys
from pullscribe.sources.scratch import materialize

SHINGLE_WORDS = 5
# Target number of shingles per block. Each set counts as at least 1/256 of this.
BLOCK_SHINGLES = 131_072
# Each pass over the unresolved signatures covers this many times more of an anchor's blocks.
REACH_GROWTH = 32
# A signature is hot if more than this many of its sets are outside its largest group.
CROWD_SETS = 128


class JaccardJoinResult(NamedTuple):
    """All links in a corpus, with documents that have identical shingle sets forming one class.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the
    same set. ``pairs`` has one row per link between two classes: ``left_id``, the larger
    ``right_id``, the intersection size ``both`` and the union size ``either``.
    """

    members: DataFrame
    pairs: DataFrame

    def count_links(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows linked to each row."""
        class_sizes = (
            self.members.filter(F.col("n_shingles") > 0).groupBy("class_id").count()
        )
        directed_edges = F.stack(F.lit(2), "left_id", "right_id", "right_id", "left_id")
        neighbours = look_up(
            self.pairs.select(directed_edges.alias("own", "class_id")),
            class_sizes,
            ["class_id"],
        )
        link_counts = (
            class_sizes.withColumn("count", F.col("count") - 1)
            .union(neighbours.select("own", "count"))
            .groupBy("class_id")
            .agg(F.sum("count").alias("n_links"))
        )
        with_counts = look_up(self.members, link_counts, ["class_id"]).fillna(
            0, ["n_links"]
        )
        return with_counts.select(*self.members.columns, "n_links")


def jaccard_join(
    documents: DataFrame,
    scheme: PartEnum = PartEnum(),
    width: int = SHINGLE_WORDS,
    bucket_postings: int = BUCKET_POSTINGS,
    block_shingles: int = BLOCK_SHINGLES,
) -> JaccardJoinResult:
    """Return every link, as defined by :func:`jaccard_components`, with its exact overlap.

    Exact duplicates add no cost, but n distinct near duplicates have up to n * (n - 1) / 2 links,
    so prefer components when groups are enough. A text that is null or has no words forms its own
    class. Classes are identified by document id: rows with a null id are dropped, and rows with the
    same id must have the same text. Other columns are ignored. Empty input gives two empty tables.
    """
    texts = select_id_and_text(documents).dropna(subset=["doc_id"])
    sets, cores, candidates = _search(texts, scheme, width, bucket_postings)
    singleton_groups = cores.select(
        F.col("set_id").alias("node"), F.col("set_id").alias("component")
    )
    blocks = _assign_blocks(
        _select_anchors(candidates), cores, singleton_groups.limit(0), block_shingles
    )
    link_dfs = []
    if (
        hot_signatures := _find_hot_signatures(candidates, singleton_groups.limit(0))
    ) is not None:
        members = _assign_hot_buckets(
            candidates, hot_signatures, cores, singleton_groups.limit(0)
        )
        buckets, dense_candidates = split_hot_buckets(
            members, scheme.percent, bucket_postings, block_shingles
        )
        link_dfs.append(
            search_buckets(buckets, scheme.percent, every_link=True, compared=None)
        )
        candidates = _select_tile_candidates(
            candidates, hot_signatures, members, dense_candidates
        )
    link_dfs.append(
        _find_all_links(
            _build_candidate_tiles(candidates, blocks), cores, scheme.percent
        )
    )
    pairs = (
        reduce(DataFrame.union, link_dfs)
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.max("both").alias("both"), F.min("either").alias("either"))
    )
    pairs = materialize(pairs, "links")

    representatives = sets.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    doc_pairs = pairs
    for side in "ab":
        doc_pairs = look_up(
            doc_pairs, representatives.toDF(side, f"{side}_id"), [side], like=pairs
        )
    left = F.least("a_id", "b_id")
    right = F.greatest("a_id", "b_id")
    return JaccardJoinResult(
        _assign_representative_ids(
            look_up(sets, representatives, ["set_id"]), "class_id"
        ),
        doc_pairs.select(
            left.alias("left_id"), right.alias("right_id"), "both", "either"
        ),
    )


def jaccard_components(
    documents: DataFrame,
    scheme: PartEnum = PartEnum(),
    width: int = SHINGLE_WORDS,
    bucket_postings: int = BUCKET_POSTINGS,
    block_shingles: int = BLOCK_SHINGLES,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its smallest member id).

    Two documents are linked if their sets of ``width``-word shingles, taken from the full text,
    have a Jaccard similarity of at least ``scheme.percent`` (inclusive). A text that is null or has
    no words has an empty set and no links. Duplicate rows are preserved. A row with a null id is
    linked as usual but never supplies a component's id. Other columns are ignored, and empty input
    gives an empty result. ``bucket_postings`` and ``block_shingles`` control task size and do not
    affect the result. ``compared`` counts the pairs of sets that are compared after step 3.
    """
    sets, cores, candidates = _search(
        select_id_and_text(documents), scheme, width, bucket_postings
    )
    anchors = materialize(_select_anchors(candidates), "anchors")
    groups = connected_components(_link_anchors(anchors, cores, scheme.percent))
    if (hot_signatures := _find_hot_signatures(candidates, groups)) is not None:
        members = _assign_hot_buckets(candidates, hot_signatures, cores, groups)
        buckets, dense_candidates = split_hot_buckets(
            members, scheme.percent, bucket_postings, block_shingles
        )
        links = search_buckets(
            buckets, scheme.percent, every_link=False, compared=compared
        )
        groups = connected_components(links.union(groups))
        candidates = _select_tile_candidates(
            candidates, hot_signatures, members, dense_candidates
        )

    shard_limit, max_shard = 1, None
    while max_shard is None or max_shard >= shard_limit:
        shard_limit *= REACH_GROWTH
        blocks = _assign_blocks(anchors, cores, groups, block_shingles)
        links = _link_tiles(
            _build_candidate_tiles(candidates, blocks, shard_limit),
            cores,
            scheme.percent,
            compared,
        )
        groups = connected_components(links.union(groups))
        max_shard = blocks.agg(F.max("shard")).first()[0] or 0

    grouped = look_up(sets, groups.withColumnRenamed("node", "set_id"), ["set_id"])
    grouped = materialize(grouped.select("doc_id", "size", _group_id()), "groups")
    representatives = grouped.groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return _assign_representative_ids(
        look_up(grouped, representatives, ["group"]), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Deduplicate documents, keeping the rows with the smallest id in each component.

    Rows with the same id are kept or dropped together, and rows with a null id are always kept. So
    are texts that are null, empty or have no words, since they have no links. Texts of any length
    are compared in full, all columns pass through regardless of name, and empty input stays empty.
    """
    components = jaccard_components(documents, scheme)
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    duplicate_ids = materialize(duplicate_ids, "near-copies")
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _search(
    texts: DataFrame, scheme: PartEnum, width: int, bucket_postings: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each text's set, the cores of sets that may match, and their candidate signatures."""
    sets = materialize(assign_shingle_sets(texts, width), "sets")
    cores = find_shared_shingles(texts, sets, width, scheme.percent, bucket_postings)
    return sets, cores, _find_candidates(materialize(scheme.sign(cores), "signatures"))


def _assign_representative_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Set ``output_col`` to ``first_id``, or to the document's own id if it has no words."""
    representative_id = F.when(F.col("size") > 0, F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    return df.select(
        "doc_id", F.col("size").alias("n_shingles"), representative_id.alias(output_col)
    )


def _find_candidates(signatures: DataFrame) -> DataFrame:
    """Return the (``signature``, ``set_id``) rows that may match, with each signature's ``leader``.

    The leader has the fewest private (unshared) shingles, so a set with too little slack to match
    the leader cannot match any set with that signature.
    """
    leader_sort_key = F.shiftleft(F.col("private").cast("bigint"), 32) + F.pmod(
        "set_id", F.lit(2**32)
    )
    leaders = (
        signatures.groupBy("signature")
        .agg(
            F.min_by("set_id", leader_sort_key).alias("leader"),
            F.min("private").alias("least_private"),
            F.count("*").alias("holders"),
        )
        .filter(F.col("holders") > 1)
    )
    with_leaders = look_up(signatures, leaders, ["signature"], "inner").filter(
        "slack >= least_private"
    )
    candidates = materialize(
        with_leaders.select("signature", "set_id", "leader"), "candidates"
    )
    return candidates.withColumn("in_crowd", F.lit(False))


def _select_anchors(candidates: DataFrame) -> DataFrame:
    """Select each set's ``anchor``: its most frequent other leader, falling back to itself."""
    votes = F.count_if(F.col("leader") != F.col("set_id")).alias("votes")
    vote_counts = candidates.groupBy("set_id", "leader").agg(votes)
    return vote_counts.groupBy("set_id").agg(
        F.max_by("leader", "votes").alias("anchor")
    )


def _link_anchors(anchors: DataFrame, cores: DataFrame, percent: int) -> DataFrame:
    """Return the links (``a``, ``b``) between sets and their anchors."""
    pairs = anchors.filter(F.col("set_id") != F.col("anchor"))
    anchor_cores = cores.select(
        F.col("set_id").alias("anchor"), F.struct("size", "core").alias("their")
    )
    intersection_size = F.size(F.array_intersect("core", "their.core")).cast("bigint")
    total_size = F.col("size").cast("bigint") + F.col("their.size")
    return (
        look_up(
            pairs.join(cores, "set_id"), anchor_cores, ["anchor"], "inner", like=pairs
        )
        .filter((100 + percent) * intersection_size >= percent * total_size)
        .select(F.col("set_id").alias("a"), F.col("anchor").alias("b"))
    )


def _group_id() -> Column:
    return F.coalesce("component", "set_id").alias("group")


def _with_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    joined = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.select(*sets.columns, _group_id())


def _find_hot_signatures(candidates: DataFrame, groups: DataFrame) -> DataFrame | None:
    """Return signatures with many sets outside their largest group, or None if there are none."""
    hot_signatures = (
        _with_groups(candidates, groups)
        .groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg((F.sum("count") - F.max("count")).alias("outside"))
        .filter(F.col("outside") > CROWD_SETS)
    )
    hot_signatures = materialize(hot_signatures, "crowded-signatures")
    return None if hot_signatures.isEmpty() else hot_signatures


def _assign_hot_buckets(
    candidates: DataFrame,
    hot_signatures: DataFrame,
    cores: DataFrame,
    groups: DataFrame,
) -> DataFrame:
    """Assign sets that are transitively connected by hot signatures to the same ``bucket``."""
    leader_edges = look_up(
        candidates, hot_signatures, ["signature"], "left_semi"
    ).select("set_id", "leader")
    leader_edges = materialize(leader_edges.distinct(), "crowd-leaders")
    buckets = _with_groups(
        leader_edges.select("set_id").distinct(),
        connected_components(leader_edges.toDF("a", "b")),
    )
    members = materialize(
        _with_groups(buckets.toDF("set_id", "bucket"), groups), "crowd-members"
    )
    return members.join(cores.select("set_id", "size", "core"), "set_id")


def _select_tile_candidates(
    candidates: DataFrame,
    hot_signatures: DataFrame,
    members: DataFrame,
    dense_candidates: DataFrame,
) -> DataFrame:
    """Return the candidates left to verify in tiles. Pairs of ``in_crowd`` sets can be skipped."""
    regular_candidates = (
        look_up(candidates.drop("in_crowd"), hot_signatures, ["signature"], "left_anti")
        .join(members, "set_id", "left")
        .select("signature", "set_id", F.isnotnull("bucket").alias("in_crowd"))
    )
    return materialize(
        regular_candidates.union(dense_candidates.withColumn("in_crowd", F.lit(False))),
        "candidates",
    )


def _assign_blocks(
    anchors: DataFrame, cores: DataFrame, groups: DataFrame, block_shingles: int
) -> DataFrame:
    """Return each set's current ``group`` and its ``block``, one ``shard`` of its anchor's sets.

    Ungrouped sets go in separate blocks, so few blocks contain unresolved pairs.
    """
    partition_keys = ["anchor", "is_stray"]
    sets = (
        anchors.join(cores.select("set_id", "size"), "set_id")
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(
            "set_id",
            "anchor",
            "size",
            _group_id(),
            F.isnull("component").alias("is_stray"),
        )
    )
    sets = materialize(sets, "families")
    total_size = F.sum(F.greatest("size", F.lit(block_shingles // SETS_PER_BLOCK)))
    shard_counts = sets.groupBy(partition_keys).agg(
        F.ceil(total_size / block_shingles).alias("shards")
    )
    sharded = look_up(sets, shard_counts, partition_keys).withColumn(
        "shard", F.pmod("set_id", "shards")
    )
    block = F.xxhash64(*partition_keys, "shard").alias("block")
    return materialize(sharded.select("set_id", "group", "shard", block), "blocks")


def _build_candidate_tiles(
    candidates: DataFrame, blocks: DataFrame, shard_limit: float = np.inf
) -> DataFrame:
    """Build tiles that together cover every candidate pair whose sets are in different groups.

    One set of such a pair is outside the signature's ``main`` group, so blocks entirely inside that
    group are never paired together. The other set is searched for in shards below ``shard_limit``.
    """
    min_group = F.col("low")
    max_group = F.col("high")
    main_group = F.col("main")
    block_signatures = (
        candidates.join(blocks, "set_id")
        .groupBy("signature", "block", "shard", "in_crowd")
        .agg(
            F.min("group").alias("low"),
            F.max("group").alias("high"),
            F.count("*").alias("sets"),
        )
    )
    block_signatures = materialize(block_signatures, "block-signatures")
    mixed_signatures = (
        block_signatures.groupBy("signature")
        .agg(
            F.max_by(min_group, "sets").alias("main"),
            (F.min(min_group) != F.max(max_group)).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    unresolved = materialize(
        look_up(block_signatures, mixed_signatures, ["signature"], "inner"),
        "open-signatures",
    )
    outside_main, within_limit = (
        unresolved.filter(condition).select("signature", F.struct("*").alias(side))
        for side, condition in (
            ("a", (min_group != main_group) | (max_group != main_group)),
            ("b", F.col("shard") < shard_limit),
        )
    )
    groups_differ = (F.col("a.low") != F.col("b.high")) | (
        F.col("a.high") != F.col("b.low")
    )
    block_pairs = (
        look_up(within_limit, outside_main, ["signature"], "inner")
        .filter(groups_differ & ~(F.col("a.in_crowd") & F.col("b.in_crowd")))
        .select(
            F.array_distinct(F.sort_array(F.array("a.block", "b.block"))).alias(
                "blocks"
            )
        )
        .distinct()
    )
    tile_blocks = block_pairs.select(
        F.xxhash64("blocks").alias("tile"), F.explode("blocks").alias("block")
    )
    return tile_blocks.join(blocks, "block").select("tile", "block", "set_id")


def _link_tiles(
    tiles: DataFrame, cores: DataFrame, percent: int, compared: Accumulator | None
) -> DataFrame:
    """Return links (``a``, ``b``) that span the components in each tile, at most one per set."""

    def find_spanning_links(tile: pa.Table) -> pa.Table:
        if compared is not None:
            compared.add(len(tile) * (len(tile) - 1) // 2)
        tile = tile.sort_by("set_id")
        ids, (intersections, unions) = tile["set_id"].to_numpy(), _compute_overlaps(
            tile
        )
        adjacency = 100 * intersections >= percent * unions
        np.fill_diagonal(adjacency, True)
        labels = np.arange(len(ids))
        while not np.array_equal(
            labels, min_labels := np.where(adjacency, labels, len(ids)).min(axis=1)
        ):
            labels = min_labels[min_labels]
        is_non_root = labels != np.arange(len(ids))
        return pa.table({"a": ids[is_non_root], "b": ids[labels[is_non_root]]})

    return _group_sets_by_tile(tiles, cores).applyInArrow(
        find_spanning_links, "a long, b long"
    )


def _find_all_links(tiles: DataFrame, cores: DataFrame, percent: int) -> DataFrame:
    """Return all links (``a``, ``b``). Links within a block come from its single-block tile."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        blocks = tile["block"].to_numpy()
        intersections, unions = _compute_overlaps(tile)
        order_keys = ids if (blocks == blocks[0]).all() else blocks
        a, b = np.nonzero(
            (100 * intersections >= percent * unions)
            & (order_keys[:, None] < order_keys)
        )
        return pa.table(
            {
                "a": ids[a],
                "b": ids[b],
                "both": intersections[a, b],
                "either": unions[a, b],
            }
        )

    return _group_sets_by_tile(tiles, cores).applyInArrow(
        find_tile_links, "a long, b long, both long, either long"
    )


def _group_sets_by_tile(tiles: DataFrame, cores: DataFrame) -> GroupedData:
    """Join each set to its size and core, and group by tile."""
    tiles = materialize(tiles, "tiles")
    filtered_cores = prefilter_by_keys(
        cores.select("set_id", "size", "core"), tiles, ["set_id"]
    )
    return look_up(tiles, filtered_cores, ["set_id"], "inner").groupBy("tile")


def _compute_overlaps(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for each pair of distinct sets in a tile."""
    sizes = tile["size"].to_numpy().astype(np.int64)
    intersections = count_shared_shingles(
        arrays.flat(tile["core"]), arrays.get_list_lengths(tile["core"])
    )
    arrays.release_memory()
    return intersections, sizes[:, None] + sizes - intersections
