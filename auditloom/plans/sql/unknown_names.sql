-- uses: stored_failures
-- The unknown account names that each source tried.
SELECT DISTINCT remote_ip, local_user
FROM stored_failures
WHERE existing_user = 'N' AND remote_ip || local_user IS NOT NULL
