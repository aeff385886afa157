"""DuckDB reference queries that define the expected output of the exact corpus jobs."""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER equal AS keep_id,
    count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY content)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), sized AS (
    SELECT *, unnest(if(doc_id IS NULL, [least(len(words), 10)], (
        SELECT list(DISTINCT least(len(words), 10)) FROM texts WHERE doc_id IS NULL
    ))) AS n
    FROM texts
), stretches AS (
    SELECT doc_id, item_id, n, unnest(
        [{'start': i, 'stretch': words[i:i + n - 1]} FOR i IN range(1, len(words) - n + 2)],
        max_depth := 2
    )
    FROM sized
    WHERE n > 0
), hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.start, doc.start + doc.n)) AS place
    FROM stretches doc JOIN stretches item USING (stretch)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id::TEXT, ',' ORDER BY hits.item_id::TEXT), ''))
        AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
"""

URL_VERDICTS = r"""
WITH rules (domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT DISTINCT ON (page_id)
    page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
ORDER BY length(domain || prefix) DESC
"""
