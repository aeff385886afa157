-- uses: stored_starts, login_network_blocks
SELECT
    event_id, local_user, geo_region,
    lag(event_id) OVER account AS previous_event_id,
    lag(geo_region) OVER account AS previous_region,
    sent_us - lag(sent_us) OVER account AS gap_us
FROM stored_starts JOIN login_network_blocks USING (remote_ip)
WHERE local_user || geo_region IS NOT NULL AND sent_us IS NOT NULL
WINDOW account AS (PARTITION BY local_user ORDER BY sent_us, event_id)
QUALIFY geo_region <> previous_region AND gap_us <= 3_600_000_000
