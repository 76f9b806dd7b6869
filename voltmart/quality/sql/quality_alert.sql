SELECT TIMESTAMP '2026-04-01 00:00:00' AS checked_at, count(*) AS issue_count,
       coalesce(string_agg(overall_status || ' — ' || notes, chr(10) ORDER BY run_timestamp, audit_id), '') AS details
FROM run_audit
WHERE overall_status IN ('FAIL', 'WARN') AND run_timestamp > TIMESTAMP '2026-03-31 23:00:00'
HAVING count(*) > 0
