"""DuckDB SQL equivalents of the plans in :mod:`pullscribe.plans.snapshots`."""

from pullscribe.plans.inputs_sql import RESOLVED_REQUESTS, VALID_CHANGES

INVALID_KEYS = """
SELECT owner, repo, pull_number, count(*) AS row_count,
       count(DISTINCT subject_id) AS subject_count,
       CASE WHEN owner IS NULL OR repo IS NULL OR pull_number IS NULL THEN 'null_key'
            WHEN count(DISTINCT subject_id) > 1 THEN 'conflict'
            WHEN count(subject_id) < count(*) THEN 'null_subject'
            WHEN count(*) > 1 THEN 'repeated' END AS problem
FROM pull_request_listings
GROUP BY owner, repo, pull_number
HAVING problem IS NOT NULL
"""

SNAPSHOT_DIFFERENCES = """
WITH listed AS (
    SELECT owner, repo, pull_number, count(DISTINCT subject_id) AS ids, min(subject_id) AS id
    FROM pull_request_listings
    WHERE owner IS NOT NULL AND repo IS NOT NULL AND pull_number IS NOT NULL
      AND subject_id IS NOT NULL
    GROUP BY ALL),
covered AS (SELECT * FROM pull_requests SEMI JOIN listed USING (owner, repo))
SELECT owner, repo, pull_number,
       CASE WHEN ids > 1 THEN 'ambiguous' WHEN subject_id IS NULL THEN 'added'
            WHEN id IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       subject_id AS old_subject_id, CASE WHEN ids = 1 THEN id END AS new_subject_id
FROM covered FULL JOIN listed USING (owner, repo, pull_number)
WHERE ids > 1 OR subject_id IS DISTINCT FROM id
"""

REFRESHED_SNAPSHOT = f"""
WITH winners AS (
    SELECT * FROM ({VALID_CHANGES})
    QUALIFY row_number() OVER (PARTITION BY owner, repo, pull_number
                               ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT owner, repo, pull_number, subject_id, changed_at FROM winners WHERE subject_id IS NOT NULL
UNION ALL
SELECT owner, repo, pull_number, subject_id, NULL
FROM pull_requests ANTI JOIN winners USING (owner, repo, pull_number)
"""

KEY_HISTORY = f"""
WITH states AS (
    SELECT owner, repo, pull_number, changed_at, subject_id FROM ({VALID_CHANGES})
    QUALIFY change_id = max(change_id) OVER (PARTITION BY owner, repo, pull_number, changed_at)
    UNION ALL
    SELECT owner, repo, pull_number, NULL, subject_id FROM pull_requests),
turns AS (
    SELECT * FROM states
    QUALIFY subject_id IS DISTINCT FROM lag(subject_id) OVER (
        PARTITION BY owner, repo, pull_number ORDER BY changed_at NULLS FIRST))
SELECT owner, repo, pull_number, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY owner, repo, pull_number
                              ORDER BY changed_at NULLS FIRST) AS valid_to,
       subject_id
FROM turns
QUALIFY subject_id IS NOT NULL
"""

CURRENT_NAMES = """
WITH RECURSIVE moves AS (
    SELECT *, row_number() OVER (ORDER BY moved_at, move_id) AS turn
    FROM (SELECT DISTINCT * FROM repository_moves)),
links AS (
    SELECT *, (SELECT min(later.turn) FROM moves later
               WHERE later.old_repository = m.new_repository AND later.turn > m.turn) AS next_turn
    FROM moves m),
trail AS (
    SELECT old_repository, max(turn) AS turn, 1 AS hops FROM moves GROUP BY old_repository
    UNION ALL
    SELECT trail.old_repository, next_turn, hops + 1
    FROM trail JOIN links USING (turn) WHERE next_turn IS NOT NULL)
SELECT trail.old_repository, new_repository AS current_repository, hops, moved_at AS last_moved_at
FROM trail JOIN links USING (turn) WHERE next_turn IS NULL
"""

REDIRECTED_REQUESTS = f"""
SELECT request_id, current_repository, r.pull_number, p.subject_id
FROM ({RESOLVED_REQUESTS}) r
JOIN ({CURRENT_NAMES}) ON old_repository = r.owner || '/' || r.repo
LEFT JOIN pull_requests p ON p.owner = string_split(current_repository, '/')[1]
     AND p.repo = string_split(current_repository, '/')[2] AND p.pull_number = r.pull_number
WHERE error_code = 'not_found'
"""

RECONCILED_SNAPSHOT = """
WITH listing AS (SELECT DISTINCT owner, repo, pull_number, subject_id FROM pull_request_listings),
claims AS (FROM listing UNION SELECT owner, repo, pull_number, subject_id FROM pull_requests),
faulty AS (
    SELECT owner, repo FROM listing WHERE pull_number IS NULL OR subject_id IS NULL
    UNION SELECT owner, repo FROM listing GROUP BY owner, repo, pull_number HAVING count(*) > 1
    UNION SELECT owner, repo FROM listing GROUP BY owner, repo, subject_id HAVING count(*) > 1
    UNION SELECT a.owner, a.repo FROM claims a JOIN claims b USING (subject_id)
          WHERE a.owner IS DISTINCT FROM b.owner OR a.repo IS DISTINCT FROM b.repo),
listed AS (
    SELECT DISTINCT l.owner, l.repo, if(f.owner IS NULL, 'listing', 'held_back') AS origin
    FROM listing l LEFT JOIN faulty f USING (owner, repo)
    WHERE l.owner IS NOT NULL AND l.repo IS NOT NULL)
SELECT * FROM listing JOIN listed USING (owner, repo) WHERE origin = 'listing'
UNION ALL
SELECT owner, repo, pull_number, subject_id, coalesce(origin, 'snapshot')
FROM pull_requests LEFT JOIN listed USING (owner, repo) WHERE origin IS DISTINCT FROM 'listing'
"""
