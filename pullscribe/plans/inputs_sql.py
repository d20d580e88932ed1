"""DuckDB SQL fragments shared by the SQL equivalents of the named queries."""

# Check that column ``doc`` contains a single valid JSON object. DuckDB also accepts NaN, Infinity
# and trailing commas, so reject those explicitly when they occur outside string literals.
IS_JSON_OBJECT = r"""
coalesce(json_valid(doc) AND regexp_matches(doc, '^[ \t\r\n]*\{') AND NOT regexp_matches(
    regexp_replace(doc, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'), false)
"""


def json_string_sql(path: str) -> str:
    """Build SQL that extracts the JSON string at ``path`` from column ``doc``."""
    return f"CASE WHEN json_type(doc, '{path}') = 'VARCHAR' THEN doc ->> '{path}' END"


def with_json_document_sql(table: str, column: str) -> str:
    """Build SQL that adds ``doc`` to ``table``: ``column`` if it is one JSON object, else NULL."""
    return f"""
SELECT * REPLACE (CASE WHEN {IS_JSON_OBJECT} THEN doc END AS doc)
FROM (SELECT *, {column} AS doc FROM {table})
"""


def keyed_requests_sql(requests_table: str) -> str:
    """Build SQL that adds the lookup key and validation error to ``requests_table``."""
    return rf"""
WITH segments AS (
    SELECT *, string_split(repository, '/')[1] AS owner, string_split(repository, '/')[2] AS repo,
           regexp_replace(string_split(ref, '/')[3], '^[\t-\r\p{{Z}}\x{{FEFF}}]+', '') AS third
    FROM {requests_table}),
numbered AS (
    SELECT * EXCLUDE (third), TRY_CAST(TRY_CAST(
               CASE WHEN regexp_matches(third, '^[+-]?0[xX]')
                    THEN regexp_extract(lower(third), '^[+-]?(0x[0-9a-f]+)', 1)
                    ELSE regexp_extract(third, '^[+-]?([0-9]+)', 1) END AS BIGINT)
               * CASE WHEN third LIKE '-%' THEN -1 ELSE 1 END AS INT) AS pull_number
    FROM segments)
SELECT *, CASE WHEN coalesce(repository, '') = '' THEN 'missing_repository'
               WHEN coalesce(ref, '') = '' THEN 'missing_ref'
               WHEN repo IS NULL THEN 'invalid_repository'
               WHEN pull_number IS NULL THEN 'invalid_pull_number' END AS invalid
FROM numbered
"""


def resolved_requests_sql(requests_table: str) -> str:
    """Build SQL that adds the lookup key, subject ID and error code to ``requests_table``."""
    return f"""
SELECT *, coalesce(invalid, CASE WHEN subject_id IS NULL THEN 'not_found' END) AS error_code
FROM ({keyed_requests_sql(requests_table)}) LEFT JOIN pull_requests USING (owner, repo, pull_number)
"""


KEYED_REQUESTS = keyed_requests_sql("comment_requests")
RESOLVED_REQUESTS = resolved_requests_sql("comment_requests")

NEW_COMMENTS = f"""
SELECT request_id, subject_id, coalesce(body, 'Some Comment') AS body, requested_at AS created_at
FROM ({RESOLVED_REQUESTS}) WHERE error_code IS NULL
"""

VALID_CHANGES = """
SELECT DISTINCT owner, repo, pull_number, changed_at, change_id,
       CASE WHEN change_kind = 'upsert' THEN subject_id END AS subject_id
FROM pull_request_changes
WHERE change_kind = 'delete' OR (change_kind = 'upsert' AND subject_id IS NOT NULL)
"""

LOOKUP_LOG = f"""
SELECT request_id, logged_at, {json_string_sql("$.repository.pullRequest.id")} AS subject_id
FROM ({with_json_document_sql("lookup_responses", "response")})
"""
