WITH seen AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, run_timestamp) + to_minutes(unnest([0, 30, 60])) AS checked_at
    FROM run_audit
    WHERE overall_status IN ('FAIL', 'WARN'))
SELECT checked_at, count(*) FILTER (overall_status = 'FAIL') AS fail_count, count(*) FILTER (overall_status = 'WARN') AS warn_count,
       coalesce(string_agg(overall_status || ' — ' || notes, chr(10) ORDER BY run_timestamp, audit_id), '') AS details
FROM seen
WHERE run_timestamp > checked_at - INTERVAL 1 HOUR AND run_timestamp <= checked_at
GROUP BY checked_at
