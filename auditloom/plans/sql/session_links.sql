-- uses: stored_starts, address_owners
-- Each session start with the login that it hopped from, if any.
WITH starts AS (
    SELECT event_id, lower(host) AS host, local_user, sent_us, remote_ip, source
    FROM stored_starts LEFT JOIN address_owners ON host_ip = remote_ip
    WHERE host || local_user IS NOT NULL AND sent_us IS NOT NULL
)
SELECT DISTINCT ON (c.event_id) c.event_id, c.remote_ip, p.event_id AS parent
FROM starts c LEFT JOIN starts p
    ON p.host = c.source AND p.local_user = c.local_user
    AND c.sent_us - p.sent_us BETWEEN 1 AND 43_200_000_000
ORDER BY p.sent_us DESC, p.event_id DESC
