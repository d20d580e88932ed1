"""Tests for URL rules and link-graph score propagation. All hosts are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from pullscribe.llm import waves
from pullscribe.llm.queries import URL_RULES, url_verdicts
from pullscribe.llm.queries_sql import RULE_MATCHED_URLS
from pullscribe.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    classify_urls,
    propagate_scores,
)
from tests.llm.support import query_corpus_rows, with_conflicting_columns
from tests.support import create_df, measured, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def test_rules_handle_edge_case_urls(spark):
    cases = {
        None: ("", "", None),
        "example.org/es/": ("", "", None),
        "HTTP://WWW.Example.ORG/es/x?y#z": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
        ),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://a.org?/es/": ("a.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "x://Ä.com/de/\nhttp://b.org/": ("Ä.com", "/de/\nhttp://b.org/", "com/de/"),
        "://com/fr/": ("com", "/fr/", "com/fr/"),
    }
    pages_df = with_conflicting_columns(
        create_df(
            spark, PAGES_SCHEMA, [(n, url, None) for n, url in enumerate(cases)] * 2
        )
    )
    rows = collect_sorted_rows(classify_urls(pages_df, URL_RULES))
    assert rows[::2] == rows[1::2] and [row[1:4] for row in rows[::2]] == list(
        cases.values()
    )
    assert [n for n, *_, verdict, _, _ in rows[::2] if verdict == BLOCK] == [2, 3, 8]
    assert classify_urls(pages_df.limit(0), URL_RULES).isEmpty()


def test_distrust_propagates_to_hosts_linking_to_blocked_host(spark):
    html_by_host = {
        "good": '<a href="http://endorsed.test/">',
        "bad": '<a href="http://victim.test/">',
        "farm": "x" * 10**6 + "<A class=x HREF=//BAD.test/page>",
        "feeder": "<a\nhref='https://farm.test?x'>",
        "endorsed": '<a href="https://bad.test">',
        "victim": '<a href="/bad.test"> <img src="http://bad.test/"> <a data-href="//bad.test">',
    }
    rows = [(None, f"http://{name}.test/", html) for name, html in html_by_host.items()]
    rules = [
        UrlRule(ALLOW, "good.test"),
        UrlRule(ALLOW, "bad.test"),
        UrlRule(BLOCK, "bad.test"),
    ]
    classified_df = classify_urls(create_df(spark, PAGES_SCHEMA, rows), rules)
    blocked_hosts = collect_sorted_rows(
        classified_df.filter(classified_df.verdict == BLOCK), "host"
    )
    assert blocked_hosts == [("bad.test",), ("farm.test",), ("feeder.test",)]


def create_linked_pages_df(spark, links: dict[str, list[str]]):
    anchors = {
        name: [f'<a href="//{target}.test">' for target in links[name]]
        for name in links
    }
    return create_df(
        spark,
        PAGES_SCHEMA,
        [(0, f"http://{name}.test/", "".join(tags)) for name, tags in anchors.items()],
    )


@pytest.mark.parametrize("unrelated", [0, 300])
def test_unrelated_seeds_do_not_affect_verdicts(spark, unrelated):
    links = {"bad": [], "farm": ["bad"], "feeder": ["farm"]}
    links |= {
        "good": ["friend"],
        "friend": ["endorsed"],
        "endorsed": ["x.bad"],
        "x.bad": [],
    }
    links |= {f"{n}.{kind}": [] for n in range(unrelated) for kind in ("good", "bad")}
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
    classified_df = classify_urls(create_linked_pages_df(spark, links), rules).filter(
        "rule IS NULL"
    )
    assert collect_sorted_rows(
        classified_df, "host", "verdict", "trust", "distrust"
    ) == [
        ("endorsed.test", ALLOW, pytest.approx(0.85**2), 0.85),
        ("farm.test", BLOCK, 0, 0.85),
        ("feeder.test", BLOCK, 0, pytest.approx(0.85**2)),
        ("friend.test", ALLOW, 0.85, pytest.approx(0.85**2)),
    ]


def test_propagation_continues_while_a_verdict_is_undecided(spark):
    # The link farm's distrust converges to 0.1 / 0.99, and is within tolerance long before it
    # reaches the blocking threshold.
    pages_df = create_linked_pages_df(spark, {"bad": ["farm"], "farm": ["bad"]})
    config = PropagationConfig(damping=0.1, min_distrust=0.101005)
    classified_df = classify_urls(pages_df, [UrlRule(BLOCK, "bad.test")], config)
    assert collect_sorted_rows(classified_df, "host", "verdict") == [
        ("bad.test", BLOCK),
        ("farm.test", BLOCK),
    ]


@pytest.mark.parametrize("per_list", [4096, 3], ids=["one list per host", "split hubs"])
def test_scores_match_linear_system_solution(spark, monkeypatch, per_list):
    monkeypatch.setattr(waves, "LINKS_PER_LIST", per_list)
    rng = Random(0)
    links = {(rng.randrange(12), rng.choice([0, rng.randrange(12)])) for _ in range(40)}
    adjacency = np.zeros((12, 12))
    adjacency[tuple(zip(*links))] = 1
    seeds = [("1", 1.0, 0.0), ("0", 0.0, 1.0)]
    scores_df = propagate_scores(
        create_df(
            spark, "source string, target string", [(str(a), str(b)) for a, b in links]
        ),
        create_df(spark, "host string, trust double, distrust double", seeds),
        PropagationConfig(damping=0.3, tolerance=0.003),
    )
    actual = np.zeros((12, 2))
    for host, *scores in scores_df.collect():
        actual[int(host)] = scores
    for column, (edges, seed) in enumerate([(adjacency, 1), (adjacency.T, 0)]):
        transition = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(np.eye(12) - 0.3 * transition.T, np.eye(12)[seed])
        assert actual[:, column] == pytest.approx(expected, abs=0.002)


def test_well_connected_graph_converges_in_few_jobs_with_default_damping(spark):
    rng, adjacency = Random(1), np.zeros((300, 300))
    links = [(a, b) for a in range(300) for b in rng.sample(range(300), 6) if a != b]
    adjacency[tuple(zip(*links))] = 1
    seeds = np.array([[n % 10 == 0, n % 10 == 1] for n in range(300)], float)
    # The "tied" host is exactly at a decision threshold, and no iteration can change its scores.
    links += [("idle", "tied"), ("tied", "leaf")]
    seed_rows = [
        *((str(n), *row) for n, row in enumerate(seeds.tolist())),
        ("tied", 0.25, 0.5),
    ]
    with measured(spark) as metrics:
        scores_df = propagate_scores(
            create_df(
                spark,
                "source string, target string",
                [(str(a), str(b)) for a, b in links],
            ),
            create_df(spark, "host string, trust double, distrust double", seed_rows),
        )
    scores_by_host = {host: scores for host, *scores in scores_df.collect()}
    actual = np.array([scores_by_host[str(n)] for n in range(300)]).T
    transitions = [
        edges / np.maximum(edges.sum(axis=1), 1)[:, None]
        for edges in (adjacency, adjacency.T)
    ]
    expected = [
        np.linalg.solve(np.eye(300) - 0.85 * a.T, b)
        for a, b in zip(transitions, seeds.T)
    ]
    actual_blocked, expected_blocked = (
        (distrust >= 0.1) & (distrust > 2 * trust)
        for trust, distrust in (actual, expected)
    )
    assert actual == pytest.approx(np.array(expected), abs=0.001) and scores_by_host[
        "tied"
    ] == [0.25, 0.5]
    assert (
        (actual_blocked == expected_blocked).all()
        and actual_blocked.any()
        and metrics["jobs"] < 100
    )


def test_allows_all_hosts_when_there_are_no_seeds(spark):
    classified_df = classify_urls(
        create_linked_pages_df(spark, {"a": ["b"], "b": ["a"]}), []
    )
    assert (
        collect_sorted_rows(classified_df, "verdict", "trust", "distrust")
        == [(ALLOW, 0, 0)] * 2
    )


def test_sample_page_rule_verdicts_match_reference_sql(spark, data_root):
    rows = collect_sorted_rows(url_verdicts(spark, str(data_root / "sf0.01")))
    assert {row[4] for row in rows} == {ALLOW, BLOCK}
    rule_matches = Counter((*row[:4], row[3] and row[4]) for row in rows)
    assert rule_matches == query_corpus_rows(data_root / "sf0.01", RULE_MATCHED_URLS)
