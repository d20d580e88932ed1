"""Follow repository renames and transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pullscribe.functions.addresses import extract_owner, extract_repo, build_slug
from pullscribe.functions.times import epoch_micros
from pullscribe.operators.chains import find_chain_ends
from pullscribe.operators.keyed import keep_last, look_up
from pullscribe.operators.ordered import as_of_join
from pullscribe.operators.outcomes import resolve_subjects
from pullscribe.operators.requests import add_lookup_keys
from pullscribe.schemas import LOOKUP_KEY, MOVES
from pullscribe.sources.scratch import materialize


def resolve_current_names(moves: DataFrame) -> DataFrame:
    """The name that each former slug's repository has now, however many moves it took.

    A slug belongs to whoever left it last. From there the trail takes the first later move that
    leaves the name just reached; since it only goes forward in time, it cannot loop.
    """
    moves = materialize(moves.select(MOVES.names).distinct(), "moves")
    # With time reversed, the first later move is the one that an as-of join finds.
    reversed_order = F.struct(
        (-epoch_micros(F.col("moved_at"))).alias("time"),
        F.bitwise_not("move_id").alias("tie"),
    ).alias("order")
    arrivals = moves.select(
        F.col("new_repository").alias("name"), reversed_order, "move_id"
    )
    departures = moves.select(
        F.col("old_repository").alias("name"), reversed_order, "move_id"
    )
    links = as_of_join(arrivals, departures, ["name"], "order", strict=True).select(
        F.col("move_id").alias("node"), F.col("match.move_id").alias("successor")
    )
    first_moves = keep_last(moves, ["old_repository"], ["moved_at", "move_id"])
    last_moves = moves.select(
        F.col("move_id").alias("last_node"),
        F.col("new_repository").alias("current_repository"),
        F.col("moved_at").alias("last_moved_at"),
    )
    chains = find_chain_ends(links)
    hops = F.col("length").cast("int").alias("hops")
    return (
        first_moves.select("old_repository", F.col("move_id").alias("node"))
        .join(chains, "node")
        .transform(look_up, last_moves, ["last_node"], like=chains)
        .select("old_repository", "current_repository", hops, "last_moved_at")
    )


def redirect_moved_requests(
    requests: DataFrame, pull_requests: DataFrame, moves: DataFrame
) -> DataFrame:
    """Look up, under the current name, the requests that miss because they use a former one.

    A request that matches the snapshot as it is stays untouched, even if its slug was once left.
    ``subject_id`` is null if the current name does not help either.
    """
    slug = build_slug("owner", "repo").alias("old_repository")
    former = add_lookup_keys(requests).select(
        "request_id", *LOOKUP_KEY, "error_code", slug
    )
    names = resolve_current_names(moves).select("old_repository", "current_repository")
    moved = materialize(look_up(former, names, ["old_repository"], "inner"), "moved")
    missed = resolve_subjects(moved, pull_requests).filter(
        F.col("error_code") == "not_found"
    )
    name = F.col("current_repository")
    current = {"owner": extract_owner(name), "repo": extract_repo(name)}
    renamed = missed.withColumns(current).drop("subject_id")
    return look_up(
        renamed, pull_requests, LOOKUP_KEY, like=moved.withColumns(current)
    ).select("request_id", "current_repository", "pull_number", "subject_id")
