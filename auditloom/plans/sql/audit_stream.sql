-- uses: login_audit_load, command_audit_load
SELECT 'login' AS audit_table, * FROM login_audit_load
UNION ALL BY NAME
SELECT 'command' AS audit_table, * FROM command_audit_load
