"""Suggest the nearest known repository for a mistyped slug.

A signature-based similarity join avoids comparing all pairs. Each known slug is split into eight
blocks, of which two edits affect at most two. For each pair of blocks, the other six are hashed
into a *signature*. An unknown slug generates signatures for every possible length change of the
two excluded blocks. Edit distance is computed only for slugs that share a signature.

When many slugs share a signature, such as repositories with the same long owner name, the two
excluded blocks are still at most two edits apart, so they are split and hashed recursively. Each
level quarters the text, so the same algorithm handles any slug length with no false negatives.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.functions.addresses import build_slug
from pullscribe.operators.keyed import keep_first, look_up, prefilter_by_keys
from pullscribe.operators.requests import split_repository
from pullscribe.session import get_shuffle_partitions
from pullscribe.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
_NUM_BLOCKS = 8
# A signature is a hot key if more than this many slugs share it on each side of the join.
_RARE_SIGNATURE_THRESHOLD = 16
_LENGTH_DELTAS = [
    pair
    for pair in product(range(-2, 3), repeat=2)
    if sum(map(abs, pair)) <= MAX_EDIT_DISTANCE
]


def find_nearest_repositories(
    requests: DataFrame, pull_requests: DataFrame
) -> DataFrame:
    """Match each requested slug not in the snapshot to the nearest known slug by edit distance.

    Ties are broken by code point order. ``suggestion`` and ``distance`` are null if no slug is
    within :data:`MAX_EDIT_DISTANCE`.
    """
    slug = build_slug("owner", "repo").alias("slug")
    requested_slugs = split_repository(requests).select(
        slug, F.lit(False).alias("known")
    )
    slugs = materialize(
        requested_slugs.unionByName(
            pull_requests.select(slug, F.lit(True).alias("known"))
        )
        .groupBy("slug")
        .agg(F.count("*").alias("requests"), F.bool_or("known").alias("known"))
        .dropna(subset=["slug"])
        .withColumn("id", F.monotonically_increasing_id()),
        "slugs",
    )
    unknown_slugs = slugs.filter("not known")
    known_slugs = slugs.filter("known").select("id", "slug").toDF("near", "suggestion")
    candidate_pairs = generate_candidate_pairs(slugs)

    # Spark returns -1 above the threshold. Rank it last, as filtering would compute distance twice.
    distance = F.levenshtein("slug", "suggestion", MAX_EDIT_DISTANCE).alias("distance")
    scored_pairs = (
        candidate_pairs.join(known_slugs, "near")
        .join(unknown_slugs, "id")
        .select("id", "suggestion", distance)
        .withColumn("too_far", F.col("distance") < 0)
    )
    nearest = keep_first(scored_pairs, ["id"], ["too_far", "distance", "suggestion"])
    return unknown_slugs.join(nearest.filter("not too_far"), "id", "left").select(
        "slug", "requests", "suggestion", "distance"
    )


def generate_candidate_pairs(slugs: DataFrame) -> DataFrame:
    """Return distinct candidate pairs of unknown (``id``) and known (``near``) slug IDs."""
    return reduce(DataFrame.union, find_signature_matches(slugs)).distinct()


def find_signature_matches(slugs: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per level, with an ID pair for each rare signature two slugs share."""
    pending = slugs.select(
        "id", "known", F.lit(0).alias("signature"), F.col("slug").alias("rest")
    )
    is_known, matches = F.col("known"), []
    while True:
        # Each row explodes into many signatures, so input size is a poor guide to partition count.
        signatures = _sign(
            pending.repartition(get_shuffle_partitions(slugs.sparkSession), "id")
        )
        min_side_count = F.least(F.count_if(is_known), F.count_if(~is_known)).alias(
            "fewer"
        )
        shared = materialize(
            signatures.groupBy("signature").agg(min_side_count).filter("fewer > 0"),
            "shared",
        )
        matched = look_up(
            prefilter_by_keys(signatures, shared, ["signature"]),
            shared,
            ["signature"],
            "inner",
        )
        needs_split = (F.col("fewer") > _RARE_SIGNATURE_THRESHOLD) & ~F.col("is_finest")
        matched = materialize(
            matched.withColumn("rest", F.when(needs_split, F.col("rest"))), "signatures"
        )
        final_signatures = matched.filter(F.isnull("rest"))
        known_index = final_signatures.filter(is_known).select(
            "signature", F.col("id").alias("near")
        )
        matches.append(
            final_signatures.filter(~is_known)
            .join(known_index, "signature")
            .select("id", "near")
        )
        pending = matched.dropna(subset=["rest"]).select(pending.columns)
        if pending.isEmpty():
            return matches
        pending = pending.distinct()


def _explode_pairs(
    pairs: list[tuple[int, int]], first_column: str, second_column: str
) -> Column:
    return F.inline(
        F.arrays_zip(*[F.lit(list(values)) for values in zip(*pairs)])
    ).alias(first_column, second_column)


def _sign(df: DataFrame) -> DataFrame:
    """Hash six blocks of ``rest`` into each ``signature``; the other two become the new ``rest``."""

    def block_offset(block: Column) -> Column:
        return (block * F.col("length") / _NUM_BLOCKS).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return F.substring("rest", start + 1, end - start)

    block1 = F.col("early")
    block2 = F.col("late")
    delta1 = F.col("early_growth")
    total_delta = delta1 + F.col("late_growth")
    start1 = block_offset(block1)
    end1 = block_offset(block1 + 1) + delta1
    start2 = block_offset(block2) + delta1
    end2 = block_offset(block2 + 1) + total_delta
    unedited_parts = (
        substring(F.lit(0), start1),
        substring(end1, start2),
        substring(end2, F.length("rest")),
    )
    return (
        df.select("*", _explode_pairs(_LENGTH_DELTAS, "early_growth", "late_growth"))
        .filter(~F.col("known") | ((delta1 == 0) & (total_delta == 0)))
        .withColumn("length", (F.length("rest") - total_delta).cast("bigint"))
        .select(
            "*",
            _explode_pairs(list(combinations(range(_NUM_BLOCKS), 2)), "early", "late"),
        )
        .filter((F.col("length") >= 0) & (start1 <= end1) & (start2 <= end2))
        .select(
            "id",
            "known",
            F.xxhash64("signature", "length", block1, block2, *unedited_parts).alias(
                "signature"
            ),
            F.concat(substring(start1, end1), substring(start2, end2)).alias("rest"),
            (F.col("length") <= _NUM_BLOCKS).alias("is_finest"),
        )
    )
