"""Tests for repository redirects and typo suggestions."""

from collections import Counter
from random import Random

from pullscribe.operators.moves import resolve_current_names, redirect_moved_requests
from pullscribe.operators.suggestions import (
    find_nearest_repositories,
    find_signature_matches,
)
from pullscribe.plans.reports import suggest_repositories
from pullscribe.schemas import MOVES, PULL_REQUESTS, REQUESTS
from pullscribe.sources.tables import load_table
from tests.support import at, create_df, request, collect_sorted_rows


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def suggest_brute_force(
    repositories: list[str | None], known_slugs: set[str]
) -> list[tuple]:
    slug_counts = Counter(
        "/".join(text.split("/")[:2]) for text in repositories if "/" in (text or "")
    )
    suggestions = []
    for slug in sorted(set(slug_counts) - known_slugs):
        candidates = [name for name in known_slugs if abs(len(name) - len(slug)) <= 2]
        distances = [(edit_distance(slug, name), name) for name in candidates]
        distance, name = min(
            (pair for pair in distances if pair[0] <= 2), default=(None, None)
        )
        suggestions.append((slug, slug_counts[slug], name, distance))
    return suggestions


def add_typos(rng: Random, text: str, edits: int) -> str:
    for _ in range(edits):
        position = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
        inserted = rng.choice(["", "a", "B", "😀"])
        delete_count = rng.randrange(2)
        text = text[:position] + inserted + text[position + delete_count :]
    return text


def test_suggestions_match_brute_force(spark):
    rng = Random(3)
    lengths = [0, 1, 2, 3, 4, 5, 6, 9, 14] * 4 + [156, 157, 158, 159, 160, 200]
    alphabet = "abé😀\uffee "
    names = {(rng.choice("ab"), "".join(rng.choices(alphabet, k=n))) for n in lengths}
    known_slugs = {"/".join(name) for name in names}
    requested_slugs = [
        add_typos(rng, slug, edits)
        for slug in sorted(known_slugs)
        for edits in (0, 1, 2, 2, 3, 4)
    ]
    requested_slugs += [None, "", "plain", "/", "a/ab/more", "a/ab/else"]
    requests = create_df(
        spark,
        REQUESTS,
        [request(n, slug, None) for n, slug in enumerate(requested_slugs)],
    )
    pull_requests = create_df(
        spark, PULL_REQUESTS, [(*name, n, "S") for name in names for n in (1, 2)]
    )
    actual = collect_sorted_rows(find_nearest_repositories(requests, pull_requests))
    assert actual == suggest_brute_force(requested_slugs, known_slugs)
    assert {row[3] for row in actual if len(row[0]) > 160} == {None, 1, 2}


def test_long_slug_is_compared_without_truncation(spark):
    repo = "xy" * 25_000
    requested_slugs = [f"a/{repo}z", f"a/{repo}zzz"]
    requests = create_df(
        spark, REQUESTS, [request(n, slug) for n, slug in enumerate(requested_slugs)]
    )
    suggestions = find_nearest_repositories(
        requests, create_df(spark, PULL_REQUESTS, [("a", repo, 1, "S")])
    )
    assert collect_sorted_rows(suggestions, "slug", "distance") == [
        (requested_slugs[0], 1),
        (requested_slugs[1], None),
    ]


def count_signature_rows(
    spark, unknown_slugs: list[str], known_slugs: list[str]
) -> int:
    rows = [
        (n, n >= len(unknown_slugs), slug)
        for n, slug in enumerate(unknown_slugs + known_slugs)
    ]
    matches_by_level = find_signature_matches(
        create_df(spark, "id long, known boolean, slug string", rows)
    )
    return sum(matches.count() for matches in matches_by_level)


def test_repeated_characters_generate_few_candidates(spark):
    assert (
        0
        < count_signature_rows(spark, ["o/" + "a" * 97 + "b"], ["o/" + "a" * 98])
        < 100
    )


def test_long_shared_owner_prefix_does_not_cause_all_pairs_comparison(spark):
    rng = Random(4)
    slugs = [
        f"{'owner' * 30}/{''.join(rng.choices('abcdefgh', k=20))}" for _ in range(2000)
    ]
    assert count_signature_rows(spark, slugs[:1000], slugs[1000:]) < 1000


def test_signature_collisions_do_not_drop_suggestions(spark):
    rng = Random(5)
    owner = "a-rather-long-owner-name" * 2
    names = {
        (owner, "".join(rng.choices("abc", k=rng.randrange(4, 8)))) for _ in range(40)
    }
    known_slugs = {"/".join(name) for name in names}
    repos = sorted(repo for _, repo in names)
    requested_slugs = [f"{owner}/{add_typos(rng, repo, 3)}" for repo in repos]
    requested_slugs += [
        f"{add_typos(rng, owner, 1)}/{add_typos(rng, repo, 1)}" for repo in repos
    ]
    requests = create_df(
        spark, REQUESTS, [request(n, slug) for n, slug in enumerate(requested_slugs)]
    )
    pull_requests = create_df(spark, PULL_REQUESTS, [(*name, 1, "S") for name in names])
    actual = collect_sorted_rows(find_nearest_repositories(requests, pull_requests))
    assert actual == suggest_brute_force(requested_slugs, known_slugs)


def test_suggestions_match_brute_force_on_sample_tables(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    requested_slugs = [
        row.repository
        for row in load_table(spark, data_dir, "comment_requests").collect()
    ]
    known_slugs = {
        f"{r.owner}/{r.repo}"
        for r in load_table(spark, data_dir, "pull_requests").collect()
    }
    assert collect_sorted_rows(
        suggest_repositories(spark, data_dir)
    ) == suggest_brute_force(requested_slugs, known_slugs)


def test_move_chain_starts_at_latest_move_and_follows_only_later_moves(spark):
    moves = [
        (9, "o/a", "o/b", at(days=0)),
        (1, "o/b", "o/a", at(days=1)),
        (2, "o/a", "o/c", at(days=1)),
        (2, "o/a", "o/c", at(days=1)),
        (0, "o/c", "o/never", at(days=1)),
        (5, "o/same", "o/same", at(days=2)),
    ]
    assert collect_sorted_rows(
        resolve_current_names(create_df(spark, MOVES, moves))
    ) == [
        ("o/a", "o/c", 1, at(days=1)),
        ("o/b", "o/c", 2, at(days=1)),
        ("o/c", "o/never", 1, at(days=1)),
        ("o/same", "o/same", 1, at(days=2)),
    ]


def test_matched_request_is_not_redirected(spark):
    requests = create_df(
        spark, REQUESTS, [request(n, "a/old/extra", n) for n in (1, 2, 3)]
    )
    pull_requests = [
        ("a", "old", 1, "KEPT"),
        ("b", "new", 1, "S1"),
        ("b", "new", 2, "S2"),
    ]
    moves = create_df(spark, MOVES, [(1, "a/old", "b/new", at())])
    redirected = redirect_moved_requests(
        requests, create_df(spark, PULL_REQUESTS, pull_requests), moves
    )
    assert collect_sorted_rows(redirected) == [
        (2, "b/new", 2, "S2"),
        (3, "b/new", 3, None),
    ]
