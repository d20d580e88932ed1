"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda n: array_to_string(words[n:n + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY text)
"""

RULE_MATCHED_URLS = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addressed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
    arg_max(verdict, length(r.host || r.path)) AS verdict
FROM addressed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""

CONVERSATION_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY turn, role, left(text, 256), md5(text)) AS n FROM turns
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY n) AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY n) AS learned
    FROM numbered GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars,
    sha256(learned) AS loss_sha256,
    length(said) + n_turns * (length('<turn><text></turn>') - 1)
        + len(regexp_extract_all(said, '\\|</?turn>|<text>|<\|endoftext\|>')) AS formatted_chars
FROM joined
"""
