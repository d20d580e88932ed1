"""DuckDB SQL equivalents of the plans in :mod:`pullscribe.plans.reports`.

Repository suggestions have no equivalent query because DuckDB measures edit distance in bytes.
"""

from pullscribe.plans.inputs_sql import NEW_COMMENTS, RESOLVED_REQUESTS

_ASCII_LOWER_TRANSLATE_ARGS = (
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
)

OUTCOME_ROLLUP = f"""
SELECT CASE grouping(owner, repo) WHEN 0 THEN 'repo' WHEN 1 THEN 'owner' ELSE 'all' END AS grain,
       owner, repo, count(*) AS requests, count(subject_id) AS posted,
       count(*) FILTER (error_code = 'missing_repository') AS missing_repository,
       count(*) FILTER (error_code = 'missing_ref') AS missing_ref,
       count(*) FILTER (error_code = 'invalid_repository') AS invalid_repository,
       count(*) FILTER (error_code = 'invalid_pull_number') AS invalid_pull_number,
       count(*) FILTER (error_code = 'not_found') AS not_found,
       count(subject_id) / count(*) AS success_rate
FROM ({RESOLVED_REQUESTS}) GROUP BY ROLLUP (owner, repo) HAVING count(*) > 0
"""

BUSIEST_PULL_REQUESTS = f"""
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM stored_comments WHERE subject_id = p.subject_id) AS old_comments,
           (SELECT count(*) FROM ({NEW_COMMENTS}) WHERE subject_id = p.subject_id) AS new_comments
    FROM pull_requests p)
SELECT owner,
       CAST(row_number() OVER (PARTITION BY owner ORDER BY old_comments + new_comments DESC,
                               repo, pull_number) AS INT) AS place,
       repo, pull_number, subject_id, old_comments, new_comments
FROM counted WHERE old_comments + new_comments > 0 QUALIFY place <= 3
"""

MISDIRECTED_COMMENTS = f"""
SELECT request_id, ref,
       CASE WHEN starts_with(ref, 'refs/heads/') THEN 'branch'
            WHEN starts_with(ref, 'refs/tags/') THEN 'tag' ELSE 'other' END AS ref_kind,
       owner, repo, pull_number, subject_id
FROM ({RESOLVED_REQUESTS}) WHERE error_code IS NULL AND NOT starts_with(ref, 'refs/pull/')
"""

DIAGNOSED_LOOKUP_MISSES = f"""
WITH misses AS (
    SELECT owner, repo, pull_number, count(*) AS requests, min(requested_at) AS first_at
    FROM ({RESOLVED_REQUESTS}) WHERE error_code = 'not_found' GROUP BY ALL)
SELECT *, CASE
    WHEN EXISTS (
        SELECT 1 FROM pull_requests p WHERE p.pull_number = m.pull_number
        AND translate(trim(p.owner, ' '), {_ASCII_LOWER_TRANSLATE_ARGS})
            = translate(trim(m.owner, ' '), {_ASCII_LOWER_TRANSLATE_ARGS})
        AND translate(trim(p.repo, ' '), {_ASCII_LOWER_TRANSLATE_ARGS})
            = translate(trim(m.repo, ' '), {_ASCII_LOWER_TRANSLATE_ARGS})) THEN 'spelling'
    WHEN pull_number > (SELECT max(p.pull_number) FROM pull_requests p
                        WHERE p.owner = m.owner AND p.repo = m.repo) THEN 'newer_number'
    WHEN EXISTS (SELECT 1 FROM pull_requests p
                 WHERE p.owner = m.owner AND p.repo = m.repo) THEN 'unknown_number'
    WHEN owner IN (SELECT owner FROM pull_requests) THEN 'unknown_repo'
    ELSE 'unknown_owner' END AS cause
FROM misses m
"""

FAILURE_STREAKS = f"""
WITH attempts AS (
    SELECT *, count(subject_id) OVER (PARTITION BY repository ORDER BY requested_at, request_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS streak
    FROM ({RESOLVED_REQUESTS}) WHERE repository <> '')
SELECT repository, first(request_id ORDER BY requested_at, request_id) AS first_request_id,
       min(requested_at) AS started_at, max(requested_at) FILTER (subject_id IS NULL) AS ended_at,
       count(error_code) AS failures, max(requested_at) FILTER (error_code IS NULL) AS recovered_at
FROM attempts GROUP BY repository, streak HAVING failures >= 3
"""

CALL_PEAKS = f"""
WITH instants AS (
    SELECT owner, requested_at, count(*) + count(subject_id) AS calls
    FROM ({RESOLVED_REQUESTS}) WHERE repository <> '' AND ref <> '' GROUP BY ALL),
rolling AS (
    SELECT *, sum(calls) OVER (PARTITION BY owner ORDER BY epoch_us(requested_at)
                               RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS in_hour
    FROM instants)
SELECT owner, CAST(sum(calls) AS BIGINT) AS total_calls, CAST(max(in_hour) AS BIGINT) AS peak_calls,
       first(requested_at ORDER BY in_hour DESC, requested_at) AS peak_at
FROM rolling GROUP BY owner
"""

VOLUME_SPIKES = """
WITH daily AS (
    SELECT repository, CAST(requested_at AS DATE) AS request_day, count(*) AS requests
    FROM comment_requests GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(e.requests), 0) FROM daily e WHERE e.repository = d.repository
               AND d.request_day - e.request_day BETWEEN 1 AND 7) AS earlier
    FROM daily d WHERE repository <> '' AND requests >= 20)
SELECT repository, request_day, requests, earlier / 7 AS baseline
FROM compared
WHERE 7 * requests > 5 * earlier AND request_day - (SELECT min(request_day) FROM daily) >= 7
"""
