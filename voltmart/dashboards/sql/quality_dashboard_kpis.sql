WITH ids AS (SELECT count(*) AS records FROM {{bronze/records}} GROUP BY fields[22]),
layers AS (
    SELECT unnest(['BRONZE', 'SILVER', 'GOLD_FACT']) AS layer,
           unnest([coalesce(sum(records), 0)::BIGINT, count(*), count(*)]) AS row_count
    FROM ids)
SELECT *, if(latest_status = 'PASS', 'PASS', 'ISSUE') AS health
FROM (SELECT *, (SELECT if(count(*) = 0, 'NO RUNS', last(overall_status ORDER BY run_timestamp, audit_id))
                 FROM run_audit) AS latest_status
      FROM layers)
