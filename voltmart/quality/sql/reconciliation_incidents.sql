WITH runs AS (
    SELECT *, coalesce(overall_status IN ('FAIL', 'WARN'), false) AS is_bad,
           row_number() OVER sequence AS place, lead(run_timestamp) OVER sequence AS next_at
    FROM run_audit
    WINDOW sequence AS (ORDER BY run_timestamp, audit_id)),
islands AS (SELECT *, place - row_number() OVER (ORDER BY place) AS island FROM runs WHERE is_bad)
SELECT first(audit_id ORDER BY place) AS first_audit_id, min(run_timestamp) AS started_at,
       max(run_timestamp) AS last_seen_at, count(*) AS run_count,
       count(*) FILTER (overall_status = 'FAIL') AS fail_count, last(next_at ORDER BY place) AS resolved_at
FROM islands
GROUP BY island
