"""DuckDB SQL equivalents of the queries in :mod:`pullscribe.plans.exchange`."""

from pullscribe.plans.inputs_sql import (
    KEYED_REQUESTS,
    LOOKUP_LOG,
    NEW_COMMENTS,
    RESOLVED_REQUESTS,
    json_string_sql,
    with_json_document_sql,
)

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

TYPED_REQUESTS = """
SELECT request_id, repository, ref, body, requested_at, received_at FROM comment_requests
"""

PARSED_LINES = rf"""
WITH fields AS (
    SELECT *, {json_string_sql("$.requested_at")} AS written,
           CASE WHEN json_type(doc, '$.request_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$.request_id' AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(written, '{_TIMESTAMP_PATTERN}(\.\d{{1,6}})?') AND written >= '0001'
                THEN TRY_CAST(written AS TIMESTAMP) END AS asked,
           CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
                WHEN doc IS NULL THEN 'malformed'
                WHEN id IS NULL THEN 'bad_id'
                WHEN asked IS NULL THEN 'bad_time' END AS reject_reason
    FROM ({with_json_document_sql("request_lines", "raw_line")}))
SELECT line_id, file_name, id AS request_id, {json_string_sql("$.repository")} AS repository,
       {json_string_sql("$.ref")} AS ref, {json_string_sql("$.body")} AS body, asked AS requested_at,
       reject_reason
FROM fields WHERE reject_reason IS NULL
UNION ALL
SELECT line_id, file_name, NULL, NULL, NULL, NULL, NULL, reject_reason
FROM fields WHERE reject_reason IS NOT NULL
"""

ACCEPTED_LINES = f"SELECT * FROM ({PARSED_LINES}) WHERE reject_reason IS NULL"

POST_PAYLOADS = f"""
SELECT request_id, CAST(json_object('body', body, 'subjectId', subject_id) AS VARCHAR) AS payload,
       subject_id, body
FROM ({NEW_COMMENTS})
"""

LOGGED_SUBJECT_IDS = f"SELECT request_id, subject_id FROM ({LOOKUP_LOG})"

RECEIPTS = """
SELECT request_id,
       {'commentEdge': {'node': {'createdAt': created_at, 'body': body}},
        'subject': {'id': subject_id}} AS receipt
FROM stored_comments
"""

PARSED_POST_RESPONSES = f"""
WITH fields AS (
    SELECT DISTINCT request_id, doc, {json_string_sql("$.subject.id")} AS subject_id,
           {json_string_sql("$.commentEdge.node.createdAt")} AS written,
           CASE WHEN subject_id IS NOT NULL THEN 'posted'
                WHEN json_array_length(doc, '$.errors') > 0 THEN 'refused'
                ELSE 'unreadable' END AS status
    FROM ({with_json_document_sql("post_responses", "response")}))
SELECT request_id, status, subject_id,
       CASE WHEN status = 'posted' THEN {json_string_sql("$.commentEdge.node.body")} END AS body,
       CASE WHEN status = 'posted' AND regexp_full_match(written, '{_TIMESTAMP_PATTERN}Z')
                 AND written >= '0001'
            THEN TRY_CAST(written AS TIMESTAMP) END AS created_at,
       CASE WHEN status = 'refused' THEN {json_string_sql("$.errors[0].type")} END AS error_type
FROM fields
"""

LOOKUP_DRIFT = f"""
SELECT request_id, r.subject_id AS snapshot_subject_id, l.subject_id AS logged_subject_id,
       CASE WHEN r.subject_id IS NULL THEN 'log_only'
            WHEN l.subject_id IS NULL THEN 'snapshot_only' ELSE 'different' END AS drift
FROM ({RESOLVED_REQUESTS}) r JOIN (SELECT DISTINCT * FROM ({LOOKUP_LOG})) l USING (request_id)
WHERE r.subject_id IS DISTINCT FROM l.subject_id
"""

RUN_TRACES = f"""
SELECT request_id,
       CASE WHEN r.request_id IS NULL THEN 'unknown_request'
            WHEN l.request_id IS NULL AND p.request_id IS NULL THEN 'not_logged'
            WHEN p.request_id IS NULL AND l.subject_id IS NULL THEN 'lookup_failed'
            WHEN p.request_id IS NULL THEN 'post_lost'
            WHEN p.subject_id IS NULL THEN 'post_failed'
            WHEN l.subject_id <> p.subject_id THEN 'wrong_subject'
            WHEN p.body IS DISTINCT FROM coalesce(r.body, 'Some Comment') THEN 'body_differs'
            ELSE 'confirmed' END AS status,
       p.subject_id
FROM comment_requests r
FULL JOIN (SELECT DISTINCT * FROM ({LOOKUP_LOG})) l USING (request_id)
FULL JOIN ({PARSED_POST_RESPONSES}) p USING (request_id)
"""

_SUBJECT_MISMATCHES = f"""
WITH latest AS (
    SELECT *, count(DISTINCT request_id) OVER (PARTITION BY owner, repo, pull_number) AS lookups
    FROM ({KEYED_REQUESTS}) JOIN ({LOOKUP_LOG}) USING (request_id)
    WHERE invalid IS NULL AND subject_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY owner, repo, pull_number
                               ORDER BY logged_at DESC, request_id DESC) = 1),
differing AS (
    SELECT struct_pack(owner, repo, pull_number) AS asked, l.subject_id, lookups,
           p.subject_id AS snapshot_subject_id, logged_at AS seen_at,
           EXISTS (FROM pull_requests k WHERE k.owner = l.owner AND k.repo = l.repo) AS known
    FROM latest l LEFT JOIN pull_requests p USING (owner, repo, pull_number)
    WHERE l.subject_id IS DISTINCT FROM p.subject_id)
SELECT *, coalesce(held, first_value(asked) OVER (
    PARTITION BY subject_id ORDER BY known DESC, lookups DESC, asked DESC)) AS home
FROM differing
LEFT JOIN (SELECT subject_id, struct_pack(owner, repo, pull_number) AS held FROM pull_requests)
USING (subject_id)
"""

SNAPSHOT_PATCHES = f"""
SELECT asked.*, subject_id, snapshot_subject_id, seen_at FROM ({_SUBJECT_MISMATCHES}) WHERE asked = home
"""

KEY_ALIASES = f"""
SELECT asked.*, subject_id, home.owner AS home_owner, home.repo AS home_repo,
       home.pull_number AS home_pull_number, lookups
FROM ({_SUBJECT_MISMATCHES}) WHERE asked <> home
"""

RETRYABLE_COMMENTS = f"""
WITH posts AS ({PARSED_POST_RESPONSES}),
refused AS (
    SELECT request_id, l.subject_id, coalesce(r.body, 'Some Comment') AS body,
           requested_at AS created_at
    FROM comment_requests r JOIN posts USING (request_id) JOIN ({LOOKUP_LOG}) l USING (request_id)
    WHERE error_type = 'TOO_FAST' AND l.subject_id IS NOT NULL),
received AS (
    SELECT subject_id, unnest([p.body, coalesce(r.body, 'Some Comment')]) AS body
    FROM posts p JOIN comment_requests r USING (request_id)
    UNION SELECT subject_id, body FROM posts)
SELECT * FROM refused ANTI JOIN received USING (subject_id, body)
QUALIFY row_number() OVER (PARTITION BY subject_id, body ORDER BY created_at, request_id) = 1
"""
