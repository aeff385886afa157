-- uses: unknown_names
WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY remote_ip) AS size FROM unknown_names QUALIFY size >= 5
)
SELECT
    a.remote_ip AS first_ip, b.remote_ip AS second_ip, count(*) AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS jaccard
FROM lists a JOIN lists b ON a.local_user = b.local_user AND a.remote_ip < b.remote_ip
GROUP BY a.remote_ip, b.remote_ip, a.size, b.size
HAVING 5 * n_shared >= 3 * (a.size + b.size - n_shared)
