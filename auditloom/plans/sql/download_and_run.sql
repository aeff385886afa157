-- uses: stored_commands
WITH steps AS (
    SELECT *, row_number() OVER (ORDER BY send_timestamp, event_id) AS place
    FROM stored_commands
    WHERE in_shell
)
SELECT
    r.event_id, r.host, r.local_user, r.command,
    d.event_id AS download_event_id, c.event_id AS chmod_event_id
FROM (FROM steps WHERE first_word LIKE './%' OR first_word LIKE '/tmp/%') r
ASOF JOIN (FROM steps WHERE program = 'chmod') c
    ON c.host = r.host AND c.local_user = r.local_user AND c.syslogtag = r.syslogtag
    AND r.place > c.place
ASOF JOIN (FROM steps WHERE program IN ('curl', 'wget')) d
    ON d.host = r.host AND d.local_user = r.local_user AND d.syslogtag = r.syslogtag
    AND c.place > d.place
WHERE epoch_us(r.send_timestamp) - epoch_us(d.send_timestamp) <= 1_800_000_000
