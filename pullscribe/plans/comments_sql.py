"""DuckDB SQL equivalents of the queries in :mod:`pullscribe.plans.comments`."""

from pullscribe.plans.inputs_sql import NEW_COMMENTS
from pullscribe.plans.snapshots_sql import REFRESHED_SNAPSHOT

COMMENTS_AFTER_APPEND = f"""
SELECT request_id, subject_id, body, created_at FROM stored_comments UNION ALL ({NEW_COMMENTS})
"""

UNSEEN_COMMENTS = f"""
SELECT * FROM ({NEW_COMMENTS}) ANTI JOIN stored_comments USING (subject_id, body)
QUALIFY row_number() OVER (PARTITION BY subject_id, body ORDER BY created_at, request_id) = 1
"""

COMPACTED_COMMENTS = """
SELECT request_id, subject_id, body, created_at, CAST(created_at AS DATE) AS created_day,
       count(*) AS copies
FROM stored_comments GROUP BY ALL
"""

ORPHANED_SUBJECTS = f"""
SELECT subject_id, count(*) AS removed, max(created_at) AS last_created_at,
       CASE WHEN subject_id IN (SELECT subject_id FROM pull_requests) THEN 'withdrawn'
            ELSE 'unknown' END AS reason
FROM stored_comments ANTI JOIN ({REFRESHED_SNAPSHOT}) USING (subject_id)
GROUP BY subject_id
"""

THROTTLED_REQUESTS = f"""
WITH RECURSIVE posts AS MATERIALIZED (
    SELECT request_id, subject_id, created_at FROM ({NEW_COMMENTS})),
instants AS MATERIALIZED (
    SELECT subject_id, created_at, min(request_id) AS leader FROM posts GROUP BY ALL),
links AS MATERIALIZED (
    SELECT i.leader, later.leader AS next_leader
    FROM instants i ASOF JOIN instants later
      ON i.subject_id = later.subject_id
     AND i.created_at + INTERVAL 600 SECOND <= later.created_at),
passed AS (
    SELECT arg_min(leader, created_at) AS leader FROM instants GROUP BY subject_id
    UNION ALL
    SELECT next_leader FROM passed JOIN links USING (leader))
SELECT request_id, p.subject_id, request_id = leader AS accepted,
       nullif(leader, request_id) AS held_by
FROM posts p ASOF JOIN (SELECT * FROM instants SEMI JOIN passed USING (leader)) a
  ON p.subject_id = a.subject_id AND p.created_at >= a.created_at
"""

DUPLICATE_TEXTS = """
SELECT subject_id, body, count(DISTINCT request_id) AS request_count, count(*) AS row_count,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM stored_comments GROUP BY subject_id, body HAVING request_count > 1
"""

THREADS = """
SELECT subject_id, row_number() OVER thread AS thread_position, request_id, body, created_at,
       epoch_us(created_at) - epoch_us(lag(created_at) OVER thread) AS gap_us,
       owner, repo, pull_number
FROM (SELECT DISTINCT * FROM stored_comments) LEFT JOIN pull_requests USING (subject_id)
WINDOW thread AS (PARTITION BY subject_id ORDER BY created_at, request_id, body)
"""

REPOSITORY_COVERAGE = """
SELECT owner, repo, count(DISTINCT p.subject_id) AS pull_count,
       count(DISTINCT c.subject_id) AS commented, pull_count - commented AS uncommented,
       count(c.subject_id) AS comment_count, commented / pull_count AS coverage
FROM pull_requests p LEFT JOIN stored_comments c ON c.subject_id = p.subject_id
GROUP BY owner, repo
"""
