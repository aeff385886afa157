-- The host that last registered each address.
SELECT DISTINCT ON (host_ip) host_ip, lower(host) AS source
FROM host_inventory
ORDER BY host_id DESC
