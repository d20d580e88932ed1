import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pullscribe import (
    annotate,
    bind_body,
    parse_pull_number,
    request_failures,
    successes,
)
from pullscribe.operators.requests import add_lookup_keys
from pullscribe.schemas import PULL_REQUESTS, REQUESTS
from pullscribe.session import session_settings
from tests.support import START, create_df, request, collect_sorted_rows

SLUG_CASES = {
    "a/b": ("a", "b", None),
    "a/b/c": ("a", "b", None),
    " A/b": (" A", "b", None),
    "a/": ("a", "", None),
    "a//c": ("a", "", None),
    "/b": ("", "b", None),
    "a": ("a", None, "invalid_repository"),
    "": ("", None, "missing_repository"),
    None: (None, None, "missing_repository"),
}

REF_CASES = {
    "refs/pull/42/merge": 42,
    "refs/pull/42": 42,
    "refs/heads/main": None,
    "refs/heads/12-fix": 12,
    "refs/heads/feature/12": None,
    "refs/tags/1.2.3": 1,
    "refs/tags/v1.2.3": None,
    "refs/pull": None,
    "refs/pull//merge": None,
    "/refs/pull/5/merge": None,
    "//5": 5,
    "a\n/b\n/5": 5,
    "refs/pull/007/merge": 7,
    "refs/pull/" + "0" * 40 + "7": 7,
    "refs/pull/1e3/merge": 1,
    "refs/pull/ \t8/merge": 8,
    "refs/pull/\u00a0\ufeff\u20288/merge": 8,
    "refs/pull/\u00858/merge": None,
    "refs/pull/\u200b8/merge": None,
    "refs/pull/\u0668/merge": None,
    "refs/pull/+5/merge": 5,
    "refs/pull/-5/merge": -5,
    "refs/pull/- 5/merge": None,
    "refs/pull/+-5/merge": None,
    "refs/pull/0/merge": 0,
    "refs/pull/0x1F/merge": 31,
    "refs/pull/-0X1f/merge": -31,
    "refs/pull/00x1F/merge": 0,
    "refs/pull/0x/merge": None,
    "refs/pull/0x0/merge": 0,
    "refs/pull/0x0000000000001Fz": 31,
    "refs/pull/0x80000000": None,
    "refs/pull/-0x80000000": -(2**31),
    "refs/pull/0xFFFFFFFFFFFFFFFFFF/merge": None,
    "refs/pull/2147483647/merge": 2**31 - 1,
    "refs/pull/-2147483648/merge": -(2**31),
    "refs/pull/2147483648/merge": None,
    "refs/pull/99999999999999999999999/merge": None,
    "": None,
    None: None,
}


def collect_pull_numbers(spark, refs) -> dict:
    return dict(
        parse_pull_number(
            create_df(spark, "ref string", [(ref,) for ref in refs])
        ).collect()
    )


def parse_leading_integer(text: str) -> int | None:
    while text and (
        text[0] in "\t\n\v\f\r\ufeff" or unicodedata.category(text[0])[0] == "Z"
    ):
        text = text[1:]
    sign = -1 if text.startswith("-") else 1
    text = text[1:] if text.startswith(("+", "-")) else text
    is_hexadecimal = text.startswith(("0x", "0X"))
    digits = (
        re.match("[0-9a-fA-F]*", text[2:])
        if is_hexadecimal
        else re.match("[0-9]*", text)
    )
    number = sign * int(digits[0], 16 if is_hexadecimal else 10) if digits[0] else None
    return number if number is not None and -(2**31) <= number < 2**31 else None


def test_slug_parsing_preserves_whitespace_and_case(spark):
    keyed_requests = add_lookup_keys(
        create_df(spark, REQUESTS, [request(1, slug) for slug in SLUG_CASES])
    )
    actual = {
        row.repository: (row.owner, row.repo, row.error_code)
        for row in keyed_requests.collect()
    }
    assert actual == SLUG_CASES


def test_parses_pull_numbers_with_ansi_mode_on_and_off(spark):
    for ansi_enabled in ("true", "false"):
        with session_settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert collect_pull_numbers(spark, REF_CASES) == REF_CASES


_REF_FRAGMENTS = st.sampled_from(
    ["0x", "0X", "-", "+", " ", "\u3000", "0", "7", "99999", "f", "/", "\n"]
)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(_REF_FRAGMENTS | st.text(max_size=1)).map("".join),
        min_size=40,
        max_size=60,
    )
)
def test_pull_number_is_leading_integer_of_third_ref_segment(session, segments):
    expected = {
        f"refs/pull/{segment}": parse_leading_integer(segment) for segment in segments
    }
    assert collect_pull_numbers(session, expected) == expected


def test_default_body_replaces_only_nulls(spark):
    bodies = [None, "", " ", 'a "quote"\r\n😀', "x" * 200_000]
    requests = create_df(
        spark, REQUESTS, [request(n, body=body) for n, body in enumerate(bodies)]
    )
    assert collect_sorted_rows(bind_body(requests), "request_id", "body") == list(
        enumerate(["Some Comment", *bodies[1:]])
    )
    assert bind_body(requests, "Hi").filter("request_id = 0").first().body == "Hi"


def test_annotate_returns_first_error_or_comment_per_request(spark):
    rows = [
        request(1, None, None),
        request(2, "a", ""),
        request(3, "a", "refs/heads/main"),
        request(4, "a/b", "refs/heads/main"),
        request(5, "A/b"),
        request(6, "a/b"),
        request(7, "a/b"),
    ]
    pull_requests = create_df(
        spark, PULL_REQUESTS, [("a", "b", 1, "S1"), ("a", "c", 1, "S2")]
    )
    outcomes = annotate(create_df(spark, REQUESTS, rows), pull_requests)
    assert collect_sorted_rows(
        request_failures(outcomes), "request_id", "error_code"
    ) == [
        (1, "missing_repository"),
        (2, "missing_ref"),
        (3, "invalid_repository"),
        (4, "invalid_pull_number"),
        (5, "not_found"),
    ]
    assert collect_sorted_rows(
        successes(outcomes), "request_id", "subject_id", "body", "created_at"
    ) == [
        (6, "S1", "Some Comment", START),
        (7, "S1", "Some Comment", START),
    ]


def test_lookup_matches_snapshot_with_bigint_pull_numbers(spark):
    pull_requests = create_df(spark, PULL_REQUESTS, [("a", "b", 1, "S1")])
    bigint_snapshot = pull_requests.withColumn(
        "pull_number", F.col("pull_number").cast("bigint")
    )
    assert (
        annotate(create_df(spark, REQUESTS, [request(1)]), bigint_snapshot)
        .first()
        .subject_id
        == "S1"
    )
