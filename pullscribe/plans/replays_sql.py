"""DuckDB SQL equivalents of the streaming-only queries in :mod:`pullscribe.plans.replays`."""

from pullscribe.plans.comments_sql import COMMENTS_AFTER_APPEND
from pullscribe.plans.exchange_sql import ACCEPTED_LINES
from pullscribe.plans.inputs_sql import LOOKUP_LOG, RESOLVED_REQUESTS

DEDUPLICATED_REQUESTS = f"""
SELECT request_id, line_id, repository, ref, body, requested_at FROM ({ACCEPTED_LINES})
QUALIFY line_id = min(line_id) OVER (PARTITION BY request_id)
"""

MATCHED_LOOKUPS = f"""
SELECT r.request_id,
       CASE WHEN subject_id IS NOT NULL THEN 'resolved' WHEN logged_at IS NOT NULL THEN 'unresolved'
            ELSE 'unanswered' END AS status,
       subject_id, epoch_us(logged_at) - epoch_us(requested_at) AS wait_us
FROM comment_requests r
LEFT JOIN (SELECT DISTINCT * FROM ({LOOKUP_LOG})) l ON l.request_id = r.request_id
     AND logged_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
WHERE repository <> '' AND ref <> ''
"""

REQUEST_BURSTS = """
WITH paused AS (
    SELECT *, requested_at > lag(requested_at) OVER (
        PARTITION BY repository, ref ORDER BY requested_at, request_id
    ) + INTERVAL 600 SECOND AS after_pause
    FROM comment_requests WHERE repository <> '' AND ref <> ''),
numbered AS (
    SELECT *, sum(CASE WHEN after_pause THEN 1 ELSE 0 END) OVER (
        PARTITION BY repository, ref ORDER BY requested_at, request_id) AS burst
    FROM paused)
SELECT repository, ref, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS requests, last(request_id ORDER BY requested_at, request_id) AS last_request_id
FROM numbered GROUP BY repository, ref, burst
"""

HOURLY_OUTCOMES = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, coalesce(error_code, 'posted') AS outcome,
       count(*) AS requests,
       count(*) FILTER (received_at > requested_at + INTERVAL 1 HOUR) AS late_requests
FROM ({RESOLVED_REQUESTS}) GROUP BY ALL
"""

FAILURE_ALERTS = f"""
SELECT repository,
       time_bucket(INTERVAL 10 MINUTE, requested_at) - to_minutes(back) AS period_start,
       count(*) AS requests, count(error_code) AS failures
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM ({RESOLVED_REQUESTS}) WHERE repository <> '')
GROUP BY ALL HAVING failures >= 5 AND 2 * failures > requests
"""

LATEST_COMMENTS = f"""
SELECT subject_id, count(*) OVER (PARTITION BY subject_id) AS comment_count,
       request_id, body, created_at
FROM ({COMMENTS_AFTER_APPEND})
QUALIFY row_number() OVER (PARTITION BY subject_id
                           ORDER BY created_at DESC, request_id DESC, body DESC) = 1
"""
