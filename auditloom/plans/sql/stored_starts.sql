-- uses: stored_logins
SELECT * FROM stored_logins WHERE message_type = 'session start'
