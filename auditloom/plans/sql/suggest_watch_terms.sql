-- uses: events_decoded, event_labels, rule_terms
WITH judged AS (
    SELECT DISTINCT event_id, body, label FROM events_decoded JOIN event_labels USING (event_id)
)
SELECT
    term,
    count(*) FILTER (label) AS n_malicious,
    count(*) FILTER (NOT label) AS n_benign,
    ln((count(*) FILTER (label) + 1) / (SELECT count(*) + 2 FROM judged WHERE label))
    - ln((count(*) FILTER (NOT label) + 1) / (SELECT count(*) + 2 FROM judged WHERE NOT label))
    AS weight
FROM (SELECT DISTINCT event_id, label, unnest(regexp_extract_all(body, '\S+')) AS term FROM judged)
WHERE term NOT IN (SELECT term FROM rule_terms)
GROUP BY term
HAVING n_malicious >= 3 AND n_malicious >= 4 * n_benign
