-- uses: command_audit_load
WITH runs AS (
    SELECT *, nullif(regexp_extract(regexp_extract(command, '\S+'), '[^/]*$'), '') AS program
    FROM (
        SELECT *, true AS training FROM command_history
        UNION
        SELECT *, false FROM command_audit_load
    )
    WHERE host || local_user || syslogtag || program IS NOT NULL AND send_timestamp IS NOT NULL
), steps AS (
    SELECT event_id, training, program, lag(program) OVER (
        PARTITION BY training, host, local_user, syslogtag ORDER BY send_timestamp, event_id
    ) AS previous_program
    FROM runs
)
SELECT event_id, previous_program, program, ln(
    (
        count(*) FILTER (training) OVER (PARTITION BY previous_program)
        + (SELECT count(DISTINCT program) FROM runs WHERE training) + 1
    ) / (count(*) FILTER (training) OVER (PARTITION BY previous_program, program) + 1)
) AS surprise
FROM steps
QUALIFY NOT training
