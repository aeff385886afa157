-- uses: stored_commands
SELECT
    program, count(*) AS n_commands, count(DISTINCT host) AS n_hosts,
    count(DISTINCT local_user) AS n_users, min(send_timestamp) AS first_seen
FROM stored_commands
WHERE program IS NOT NULL
GROUP BY program
HAVING n_hosts <= 2
