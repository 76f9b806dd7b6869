SELECT * EXCLUDE (bronze_minus_dupes)
FROM run_audit
ORDER BY run_timestamp DESC, audit_id DESC
LIMIT 50
