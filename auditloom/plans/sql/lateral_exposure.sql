-- uses: success_after_failures, address_owners
WITH RECURSIVE hops AS MATERIALIZED (
    SELECT source, lower(host) AS target, send_timestamp AS hopped_at
    FROM stored_starts JOIN address_owners ON host_ip = remote_ip
    WHERE host IS NOT NULL
), exposures AS (
    SELECT lower(host) AS host, send_timestamp AS exposed_at, true AS direct
    FROM success_after_failures
    UNION
    SELECT target, hopped_at, false
    FROM exposures JOIN hops ON source = host AND hopped_at > exposed_at
)
SELECT DISTINCT ON (host) * FROM exposures ORDER BY exposed_at, direct DESC
