-- uses: stored_commands, stored_starts
SELECT DISTINCT ON (c.event_id)
    c.event_id, s.event_id AS login_event_id, s.send_timestamp AS login_at, s.remote_ip,
    CASE WHEN s.syslogtag = c.syslogtag THEN 'tag' WHEN s.event_id IS NOT NULL THEN 'account' END
    AS matched_by
FROM stored_commands c
LEFT JOIN stored_starts s
    ON s.host = c.host AND s.local_user = c.local_user AND s.send_timestamp <= c.send_timestamp
ORDER BY matched_by DESC, login_at DESC, login_event_id DESC
