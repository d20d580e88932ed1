"""Generate small random tables with many ties, boundary values, duplicates and malformed records.

All data, including the corrupted JSON, is synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import at

REPOSITORY_NAMES = [
    ("a", "b"),
    ("a", "c"),
    ("A", "b"),
    ("z", "b"),
    ("é", "😀"),
    ("é", "\uffee"),
    ("", ""),
]
EDGE_CASE_SLUGS = [
    None,
    "",
    "a",
    "a/",
    "/b",
    "a/b/c",
    " a/B ",
    "É/😀",
    "old/x",
    "older/x/y",
    "q/r",
    "a/q",
]
EDGE_CASE_REFS = [
    None,
    "",
    "refs/pull",
    "refs/heads/main",
    "refs/heads/2-fix",
    "refs/tags/1.2.3",
    "REFS/PULL/1",
    "refs/pull/0x2/merge",
    "refs/pull/-0X1",
    "refs/pull/0xy",
    "refs/pull/\ufeff\u2003+3\n",
    "refs/pull/\x853",
    "refs/pull/2147483648/merge",
]
TEXTS = [
    "",
    " ",
    "ok",
    "Ok",
    "ok ",
    "\u00e9",
    "e\u0301",
    'say "\\"\r\n\u2028😀',
    "null",
]
BODIES = [None, None, *TEXTS]
INVALID_JSON_OBJECTS = [
    "",
    " \t",
    "17",
    "null",
    "[]",
    "<html>",
    "{",
    "{'request_id': 1}",
    '{"a":1,}',
]


def _generate_timestamp(rng: Random) -> datetime:
    """Return a timestamp on a five-minute boundary, or one microsecond before or after it."""
    timestamp = at(300 * rng.randrange(30), days=rng.choice([0, 0, 0, -1, 8, 8]))
    return timestamp + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))


def _generate_key(rng: Random) -> tuple[str, str, int]:
    return (
        ("a", "b", 1)
        if rng.random() < 0.4
        else (*rng.choice(REPOSITORY_NAMES), rng.randint(1, 6))
    )


def _serialize_with_corruption(rng: Random, payload: dict) -> str:
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    mutations = [
        text[:-1],
        text + "}",
        text + text,
        f"[{text}]",
        f'{{"data":{text}}}',
        f" {text}\t",
    ]
    return text if rng.random() < 0.8 else rng.choice(mutations + INVALID_JSON_OBJECTS)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_request(rng: Random, request_id: int) -> tuple:
    owner, repo, number = _generate_key(rng)
    slug = f"{owner}/{repo}" if rng.random() < 0.8 else rng.choice(EDGE_CASE_SLUGS)
    ref = (
        f"refs/pull/{number}/merge"
        if rng.random() < 0.6
        else rng.choice(EDGE_CASE_REFS)
    )
    requested_at = _generate_timestamp(rng)
    delay = timedelta(seconds=rng.choice([0, 1, -9000, 3600, 3601, 200_000]))
    return request_id, slug, ref, rng.choice(BODIES), requested_at, requested_at + delay


def _generate_raw_line(rng: Random, line_id: int) -> tuple:
    _, slug, ref, body, requested_at, _ = _generate_request(rng, 0)
    payload = {"repository": slug, "ref": ref, "body": body, "extra": {"request_id": 0}}
    payload |= {
        "request_id": rng.randrange(-5, 60),
        "requested_at": requested_at.isoformat(),
    }
    edge_case_fields = [
        {"request_id": value} for value in (None, "1", 1.0, 1e30, 2**63, -(2**63), True)
    ]
    edge_case_fields += [
        {"requested_at": value}
        for value in (
            7,
            "2025-02-30T00:00:00",
            "2025-03-09 02:30:00",
            "2025-03-09T24:00:00",
        )
    ]
    if rng.random() < 0.3:
        payload |= rng.choice(edge_case_fields)
    if rng.random() < 0.2:
        del payload[rng.choice(sorted(payload))]
    return line_id, f"day-{line_id % 3}.jsonl", _serialize_with_corruption(rng, payload)


def _generate_response(rng: Random, request: tuple, payloads: list[dict]) -> tuple:
    latency = timedelta(
        seconds=rng.choice([0, 1, 600]), microseconds=rng.choice([0, 1, -1])
    )
    response = (
        _serialize_with_corruption(rng, rng.choice(payloads))
        if rng.random() < 0.95
        else None
    )
    return request[0], response, request[4] + latency


def _generate_lookup_response(rng: Random, request: tuple) -> tuple:
    hits = [
        {"repository": {"pullRequest": {"id": subject_id}}}
        for subject_id in ("S0", "S0", "S0", "é", "")
    ]
    misses = [
        {"repository": None},
        {"Repository": hits[0]["repository"]},
        {"repository": []},
    ]
    return _generate_response(rng, request, hits + misses)


def _generate_post_response(rng: Random, request: tuple) -> tuple:
    timestamps = ["2025-03-09T02:30:00Z"] * 4 + [
        "2025-02-30T00:00:00Z",
        "2025-03-09T02:30:00",
        None,
    ]
    bodies = ["Some Comment" if request[3] is None else request[3]] * 4 + [
        "other",
        None,
        5,
    ]
    edge = {"node": {"createdAt": rng.choice(timestamps), "body": rng.choice(bodies)}}
    success_payloads = [{"commentEdge": edge, "subject": {"id": "S0"}}] * 6
    error_payloads = [
        {"commentEdge": None, "subject": {"id": "S1"}, "errors": [{"type": "LATE"}]},
        {"commentEdge": edge, "subject": {"id": 5}},
        {"errors": [{"type": "DENIED"}, {"type": "SECOND"}]},
        {"errors": [{"type": "TOO_FAST"}]},
        {"errors": [None]},
        {"errors": []},
        {"errors": {"type": "DENIED"}},
    ]
    return _generate_response(rng, request, success_payloads + error_payloads)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory, skewed so one pull request gets about a third."""
    rng = Random(seed)
    keys = list(
        dict.fromkeys([("a", "b", 1)] + [_generate_key(rng) for _ in range(40)])
    )
    pull_requests = [(*key, f"S{index}") for index, key in enumerate(keys)]
    subject_ids = (
        ["S0"] * 12 + [row[3] for row in pull_requests[:15]] + ["N1", "N2", "gone", ""]
    )
    requests = [
        _generate_request(rng, request_id)
        for request_id in rng.sample(range(-50, 1000), 520)
    ]
    change_types = ["upsert"] * 6 + ["delete"] * 3 + ["Delete", None]
    slugs = ["old/x", "older/x", "a/b", "a/c", "z/b/c", "plain", "hub/1", "hub/2"]
    changes = [
        (
            *_generate_key(rng),
            rng.choice([None, *subject_ids]),
            _generate_timestamp(rng),
            change_id,
            rng.choice(change_types),
        )
        for change_id in range(90)
    ]
    extra_listings = [(*_generate_key(rng), rng.choice(subject_ids)) for _ in range(20)]
    listings = [
        tuple(None if rng.random() < 0.05 else value for value in row)
        for row in pull_requests[:12] + extra_listings
    ]
    moves = [
        (move_id, *rng.choices(slugs, k=2), at(days=rng.randrange(6)))
        for move_id in range(25)
    ]
    comments = [
        (
            rng.randrange(40),
            rng.choice(subject_ids),
            rng.choice(TEXTS),
            _generate_timestamp(rng),
        )
        for _ in range(250)
    ]
    return {
        "comment_requests": requests[:500],
        "request_lines": [_generate_raw_line(rng, line_id) for line_id in range(250)],
        "pull_requests": pull_requests,
        "pull_request_changes": _with_duplicates(rng, changes),
        "pull_request_listings": _with_duplicates(rng, listings),
        "repository_moves": _with_duplicates(rng, moves),
        "stored_comments": _with_duplicates(rng, comments),
        "lookup_responses": _with_duplicates(
            rng, [_generate_lookup_response(rng, request) for request in requests[150:]]
        ),
        "post_responses": _with_duplicates(
            rng, [_generate_post_response(rng, request) for request in requests[100::2]]
        ),
    }
