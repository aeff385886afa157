-- The command history without repeats, with each command's first word and program.
SELECT DISTINCT
    *,
    regexp_extract(command, '\S+') AS first_word,
    nullif(regexp_extract(first_word, '[^/]*$'), '') AS program,
    host || local_user || syslogtag IS NOT NULL AND send_timestamp IS NOT NULL AS in_shell
FROM command_history
