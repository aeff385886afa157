-- The newest registration of each host name.
SELECT DISTINCT ON (lower(host)) lower(host) AS name, host_ip, site
FROM host_inventory
ORDER BY host_id DESC
