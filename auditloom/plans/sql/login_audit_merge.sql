-- uses: login_audit_load
SELECT *, if(event_id IN (SELECT event_id FROM login_history), 'updated', 'inserted') AS outcome
FROM (FROM login_audit_load EXCEPT FROM login_history)
UNION ALL
SELECT *, 'kept' FROM (FROM login_audit_load INTERSECT FROM login_history)
UNION ALL
SELECT DISTINCT *, 'kept' FROM login_history ANTI JOIN login_audit_load USING (event_id)
