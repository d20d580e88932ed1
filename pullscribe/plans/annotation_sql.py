"""DuckDB SQL equivalents of the queries in :mod:`pullscribe.plans.annotation`."""

from pullscribe.plans.exchange_sql import ACCEPTED_LINES
from pullscribe.plans.inputs_sql import (
    KEYED_REQUESTS,
    LOOKUP_LOG,
    RESOLVED_REQUESTS,
    VALID_CHANGES,
    resolved_requests_sql,
)
from pullscribe.plans.snapshots_sql import REFRESHED_SNAPSHOT

_OUTCOME_COLUMNS = """
request_id, owner, repo, pull_number, subject_id, coalesce(body, 'Some Comment') AS body,
requested_at AS created_at, error_code
"""

SPLIT_SLUGS = f"SELECT request_id, repository, owner, repo FROM ({KEYED_REQUESTS})"

PULL_NUMBERS = f"SELECT request_id, ref, pull_number FROM ({KEYED_REQUESTS})"

BODIES_WITH_DEFAULT = (
    "SELECT request_id, coalesce(body, 'Some Comment') AS body FROM comment_requests"
)

VALIDATED_REQUESTS = f"""
SELECT request_id, owner, repo, pull_number, coalesce(body, 'Some Comment') AS body,
       invalid AS error_code
FROM ({KEYED_REQUESTS})
"""

SUBJECTS = f"SELECT request_id, subject_id, error_code FROM ({RESOLVED_REQUESTS})"

OUTCOMES = f"SELECT {_OUTCOME_COLUMNS} FROM ({RESOLVED_REQUESTS})"

FAILURES = f"""
SELECT request_id, repository, ref, error_code,
       CASE error_code
           WHEN 'missing_repository' THEN 'not able to obtain GITHUB_REPOSITORY from process.env'
           WHEN 'missing_ref' THEN 'GITHUB_REF is missing in process.env'
           WHEN 'invalid_repository' THEN 'repository is not owner/name'
           WHEN 'invalid_pull_number' THEN 'ref holds no valid pull number'
           WHEN 'not_found' THEN 'pull request not found' END AS message
FROM ({RESOLVED_REQUESTS}) WHERE error_code IS NOT NULL
"""

FIXED_COMMENT_STATUSES = f"""
SELECT request_id, CASE WHEN error_code IS NULL THEN 'posted' ELSE 'failed' END AS status,
       subject_id, CASE WHEN error_code IS NULL THEN 'Some Comment' END AS body,
       CASE WHEN error_code IS NULL THEN requested_at END AS created_at
FROM ({RESOLVED_REQUESTS})
"""

OUTCOMES_FROM_LINES = f"""
WITH accepted AS ({ACCEPTED_LINES})
SELECT {_OUTCOME_COLUMNS} FROM ({resolved_requests_sql("accepted")})
"""

OUTCOMES_FROM_LOOKUPS = f"""
WITH answered AS (
    SELECT r.*, CASE WHEN invalid IS NULL THEN l.subject_id END AS subject_id,
           coalesce(invalid, CASE WHEN l.request_id IS NULL THEN 'no_response'
                                  WHEN l.subject_id IS NULL THEN 'not_found' END) AS error_code
    FROM ({KEYED_REQUESTS}) r
    LEFT JOIN (SELECT DISTINCT * FROM ({LOOKUP_LOG})) l ON l.request_id = r.request_id)
SELECT {_OUTCOME_COLUMNS} FROM answered
"""

COUNTS_BY_DAY = f"""
SELECT CAST(received_at AS DATE) AS arrival_day, CAST(requested_at AS DATE) AS request_day,
       count(*) AS requests, count(subject_id) AS posted, count(error_code) AS failed
FROM ({RESOLVED_REQUESTS}) GROUP BY ALL
"""

RESOLVED_AS_OF_REQUEST = f"""
WITH effective AS (
    SELECT * FROM ({VALID_CHANGES})
    QUALIFY change_id = max(change_id) OVER (PARTITION BY owner, repo, pull_number, changed_at)),
decided AS (
    SELECT request_id, r.owner, r.repo, r.pull_number, invalid,
           CASE WHEN change_id IS NULL THEN r.subject_id ELSE c.subject_id END AS subject_id
    FROM ({RESOLVED_REQUESTS}) r
    ASOF LEFT JOIN effective c ON c.owner = r.owner AND c.repo = r.repo
         AND c.pull_number = r.pull_number AND requested_at >= changed_at)
SELECT * EXCLUDE (invalid),
       coalesce(invalid, CASE WHEN subject_id IS NULL THEN 'not_found' END) AS error_code
FROM decided
"""

RETRIED_OUTCOMES = f"""
SELECT request_id, subject_id, error_code, 1 AS attempts
FROM ({RESOLVED_REQUESTS}) WHERE error_code IS DISTINCT FROM 'not_found'
UNION ALL
SELECT request_id, s.subject_id, CASE WHEN s.subject_id IS NULL THEN 'not_found' END, 2
FROM ({RESOLVED_REQUESTS}) LEFT JOIN ({REFRESHED_SNAPSHOT}) s USING (owner, repo, pull_number)
WHERE error_code = 'not_found'
"""

RUN_RECEIPTS = f"""
SELECT request_id,
       CASE WHEN o.error_code IS NULL
            THEN {{'commentEdge': {{'node': {{'createdAt': created_at, 'body': body}}}},
                   'subject': {{'id': subject_id}}}} END AS receipt,
       o.error_code, message, CAST(count(o.error_code) OVER () > 0 AS INT) AS exit_status
FROM ({OUTCOMES}) o LEFT JOIN ({FAILURES}) USING (request_id)
"""
