-- uses: stored_commands
WITH RECURSIVE uses AS (
    SELECT DISTINCT program, dense_rank() OVER (
        ORDER BY host, local_user, syslogtag, (send_timestamp AT TIME ZONE 'UTC')::DATE
    ) AS shell
    FROM stored_commands
    WHERE in_shell AND program IS NOT NULL
), singles AS MATERIALIZED (
    SELECT program, list(shell) AS shells, (SELECT max(shell) FROM uses) AS total
    FROM uses
    GROUP BY program
    HAVING count(*) >= 5
), sets AS (
    SELECT program AS programs, program AS newest, shells, total FROM singles
    UNION ALL
    SELECT
        programs || ' ' || program, program, list_intersect(s.shells, p.shells) AS common, s.total
    FROM sets s JOIN singles p ON program > newest
    WHERE len(common) >= 5 AND 50 * len(common) >= s.total
)
SELECT programs, len(shells) AS n_shells, len(shells) / total AS support
FROM sets
WHERE programs <> newest
