-- uses: command_audit_load
SELECT DISTINCT c.event_id, l.event_id AS login_event_id, c.host, c.local_user, l.ip AS remote_ip
FROM command_audit_load c
LEFT JOIN (FROM events_parsed WHERE kind = 'ssh_login') l
    ON l.host = c.host AND l.usr = c.local_user AND l.syslogtag = c.syslogtag
    AND epoch_us(c.send_timestamp) - epoch_us(l.send_timestamp) BETWEEN 0 AND 43_200_000_000
