-- uses: events_decoded, rule_terms
WITH mentions AS MATERIALIZED (
    SELECT DISTINCT event_id, body, term FROM events_decoded JOIN rule_terms ON contains(body, term)
)
SELECT rule_name, term, count(event_id) AS n_events, count(*) FILTER (NOT regexp_matches(
    ' ' || body || '  ',
    if(regexp_matches(term, '^[\w-]'), '[^\w-]', '') || regexp_escape(term)
    || if(regexp_matches(term, '[\w-]$'), '([^\w.-]|\.[^\w-])', '')
)) AS n_accidental
FROM (SELECT DISTINCT rule_name, term FROM rule_terms WHERE term <> '')
LEFT JOIN mentions USING (term)
GROUP BY rule_name, term
