-- uses: unknown_names
WITH RECURSIVE unusual AS (
    SELECT * FROM unknown_names QUALIFY count(*) OVER (PARTITION BY local_user) <= 20
), links AS MATERIALIZED (
    SELECT DISTINCT a.remote_ip AS one, b.remote_ip AS other
    FROM unusual a JOIN unusual b USING (local_user)
), reachable AS (
    SELECT remote_ip, remote_ip AS member FROM unknown_names
    UNION
    SELECT remote_ip, other FROM reachable JOIN links ON one = member
)
SELECT remote_ip, min(member) AS campaign, count(*) AS n_sources FROM reachable GROUP BY remote_ip
