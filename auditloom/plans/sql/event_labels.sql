-- The latest decided verdict on each event.
SELECT event_id, last(malicious ORDER BY decided_at, verdict_id) AS label
FROM alert_verdicts
WHERE malicious IS NOT NULL
GROUP BY event_id
