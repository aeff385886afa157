-- uses: session_links
WITH RECURSIVE chains AS (
    SELECT event_id, event_id AS origin_event_id, remote_ip AS origin_ip, 0 AS hops
    FROM session_links
    WHERE parent IS NULL
    UNION ALL
    SELECT link.event_id, origin_event_id, origin_ip, hops + 1
    FROM chains JOIN session_links link ON link.parent = chains.event_id
)
SELECT * FROM chains
