-- uses: command_attribution, session_links, success_after_failures
WITH RECURSIVE sessions AS (
    SELECT event_id, event_id AS origin_event_id, remote_ip AS origin_ip, 0 AS hops
    FROM session_links SEMI JOIN success_after_failures USING (event_id)
    UNION ALL
    SELECT link.event_id, origin_event_id, origin_ip, hops + 1
    FROM sessions JOIN session_links link ON link.parent = sessions.event_id
    WHERE link.event_id NOT IN (SELECT event_id FROM success_after_failures)
)
SELECT DISTINCT c.*, origin_event_id, origin_ip, hops
FROM command_history c
JOIN command_attribution a USING (event_id)
JOIN sessions s ON s.event_id = a.login_event_id
WHERE matched_by = 'tag'
