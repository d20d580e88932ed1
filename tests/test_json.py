"""Tests for strict JSON parsing. The malformed lines and responses are synthetic."""

from datetime import datetime

from pullscribe import comment_receipts, extract_subject_ids
from pullscribe.functions.strict_json import ALLOW_DUPLICATE_KEYS_SETTING
from pullscribe.operators.intake import parse_request_lines
from pullscribe.operators.responses import parse_post_responses
from pullscribe.schemas import COMMENTS
from pullscribe.session import session_settings
from tests.support import at, create_df

FOUND_RESPONSE = '{"repository":{"pullRequest":{"id":"PR_1"}}}'
LOOKUP_CASES = {
    FOUND_RESPONSE: "PR_1",
    f" \n{FOUND_RESPONSE}\r\n": "PR_1",
    '{"cost":[1],"repository":{"id":"R","pullRequest":{"x":1,"id":"PR\\u005f1 "}}}': "PR_1 ",
    '{"repository":{"pullRequest":{"id":""}}}': "",
    '{"repository":{"pullRequest":{"id":"null"}}}': "null",
    '{"repository":{"pullRequest":{"id":null}}}': None,
    '{"repository":{"pullRequest":{"id":7}}}': None,
    '{"repository":{"pullRequest":{"id":1.5}}}': None,
    '{"repository":{"pullRequest":{"id":true}}}': None,
    '{"repository":{"pullRequest":{"id":["PR_1"]}}}': None,
    '{"repository":{"pullRequest":{"id":{"id":"PR_1"}}}}': None,
    '{"repository":{"pullRequest":{"ID":"PR_1"}}}': None,
    '{"repository":{"pullRequest":null}}': None,
    '{"repository":null}': None,
    f'{{"data":{FOUND_RESPONSE}}}': None,
    f"[{FOUND_RESPONSE}]": None,
    FOUND_RESPONSE[:-1]: None,
    FOUND_RESPONSE + "}": None,
    FOUND_RESPONSE + "]": None,
    FOUND_RESPONSE + ",0]": None,
    FOUND_RESPONSE + ",": None,
    FOUND_RESPONSE + " trailing": None,
    FOUND_RESPONSE + FOUND_RESPONSE: None,
    f"{FOUND_RESPONSE},{FOUND_RESPONSE}": None,
    FOUND_RESPONSE.replace('"', "'"): None,
    "": None,
    None: None,
}


def make_request_line(
    request_id: str = "1", time: str = '"2025-03-09T02:30:00"', more: str = ""
) -> str:
    return f'{{"request_id":{request_id},"requested_at":{time}{more}}}'


LINE_CASES = {
    make_request_line(): None,
    make_request_line(str(2**63 - 1), '"2024-02-29T23:59:59.1"'): None,
    make_request_line(str(-(2**63)), more=',"unknown":{"request_id":"x"}'): None,
    "": "blank",
    " \t ": "blank",
    "\u00a0": "malformed",
    "17": "malformed",
    "null": "malformed",
    make_request_line() + make_request_line(): "malformed",
    make_request_line(more=","): "malformed",
    make_request_line(more=',"n":NaN'): "malformed",
    make_request_line(more=',"body":"raw\ttab"'): "malformed",
    make_request_line("01"): "malformed",
    "{}": "bad_id",
    make_request_line('"1"'): "bad_id",
    make_request_line("1.0"): "bad_id",
    make_request_line("1e2"): "bad_id",
    make_request_line("true"): "bad_id",
    make_request_line(str(2**63), "null"): "bad_id",
    make_request_line(time="null"): "bad_time",
    make_request_line(time="1741487400"): "bad_time",
    make_request_line(time='"2025-02-29T00:00:00"'): "bad_time",
    make_request_line(time='"2025-03-09T24:00:00"'): "bad_time",
    make_request_line(time='"2025-03-09T23:59:60"'): "bad_time",
    make_request_line(time='"2025-03-09 02:30:00"'): "bad_time",
    make_request_line(time='"2025-03-09T02:30:00Z"'): "bad_time",
    make_request_line(time='"2025-03-09T02:30:00."'): "bad_time",
    make_request_line(time='"2025-03-09T02:30:00\\n"'): "bad_time",
    make_request_line(time='"2025-03-09T02:30:00.1234567"'): "bad_time",
}


def test_extracts_subject_id_only_from_valid_lookup_responses(spark):
    responses_df = create_df(
        spark, "text string, response string", [(text, text) for text in LOOKUP_CASES]
    )
    for ansi_enabled in ("true", "false"):
        with session_settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert dict(extract_subject_ids(responses_df).collect()) == LOOKUP_CASES


def test_invalid_lines_have_first_reject_reason_and_null_fields(spark):
    parsed_df = parse_request_lines(
        create_df(spark, "raw_line string", [(text,) for text in LINE_CASES])
    )
    rows = parsed_df.collect()
    assert {row.raw_line: row.reject_reason for row in rows} == LINE_CASES
    rejected = [row for row in rows if row.reject_reason]
    assert {(row.request_id, row.requested_at) for row in rejected} == {(None, None)}


def test_valid_lines_are_decoded_without_trimming_or_defaults(spark):
    text = make_request_line(
        "7", '"2025-03-09T02:30:00.000123"', r',"ref":"","body":" \"a\"\n😀 "'
    )
    row = parse_request_lines(create_df(spark, "raw_line string", [(text,)])).first()
    assert (row.request_id, row.repository, row.ref, row.body) == (
        7,
        None,
        "",
        ' "a"\n😀 ',
    )
    assert row.requested_at == datetime(2025, 3, 9, 2, 30, 0, 123)


def test_classifies_post_responses_as_posted_refused_or_unreadable(spark):
    edge = '"commentEdge":{"node":{"createdAt":"2025-03-09T02:30:00Z","body":"hi"}}'
    invalid_date_edge = edge.replace("03-09", "02-30")
    expected = {
        f'{{{edge},"subject":{{"id":"S"}}}}': (
            "posted",
            "hi",
            datetime(2025, 3, 9, 2, 30),
            None,
        ),
        f'{{{invalid_date_edge},"subject":{{"id":"S"}}}}': ("posted", "hi", None, None),
        '{"subject":{"id":"S"},"errors":[{"type":"LATE"}]}': (
            "posted",
            None,
            None,
            None,
        ),
        f'{{{edge},"errors":[{{"type":"A"}},{{"type":"B"}}]}}': (
            "refused",
            None,
            None,
            "A",
        ),
        '{"errors":[null,{"type":"B"}]}': ("refused", None, None, None),
        '{"errors":[]}': ("unreadable", None, None, None),
        '{"errors":"[1]"}': ("unreadable", None, None, None),
        None: ("unreadable", None, None, None),
    }
    parsed_df = parse_post_responses(
        create_df(spark, "response string", [(text,) for text in expected])
    )
    actual = {
        r.response: (r.status, r.body, r.created_at, r.error_type)
        for r in parsed_df.collect()
    }
    assert actual == expected


def test_duplicate_json_keys_use_last_value_in_default_session(spark):
    def create_duplicate_key_df(column: str, text: str):
        default_session = spark.newSession()
        assert default_session.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) == "false"
        return create_df(
            default_session, f"{column} string", [(text[:-1] + ',"x":{"k":1,"k":2}}',)]
        )

    lines_df = parse_request_lines(
        create_duplicate_key_df(
            "raw_line", make_request_line(more=',"ref":"a","ref":"b"')
        )
    )
    assert lines_df.select("reject_reason", "request_id", "ref").first() == (
        None,
        1,
        "b",
    )
    assert (
        extract_subject_ids(create_duplicate_key_df("response", FOUND_RESPONSE))
        .first()
        .subject_id
        == "PR_1"
    )
    receipts_df = parse_post_responses(
        create_duplicate_key_df("response", '{"subject":{"id":"S"}}')
    )
    assert receipts_df.first().status == "posted"


def test_receipt_wraps_stored_comment_in_nested_struct(spark):
    receipt = (
        comment_receipts(create_df(spark, COMMENTS, [(1, "S", "", at(0.000001))]))
        .first()
        .receipt
    )
    assert receipt.asDict(recursive=True) == {
        "commentEdge": {"node": {"createdAt": at(0.000001), "body": ""}},
        "subject": {"id": "S"},
    }
