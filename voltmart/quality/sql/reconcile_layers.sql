WITH ids AS (SELECT count(*) AS records, min(ingested_at) AS first_seen FROM {{bronze/records}} GROUP BY fields[22]),
counts AS (
    SELECT coalesce(sum(records), 0)::BIGINT AS bronze, count(*) AS vehicles,
           count(*) FILTER (first_seen <= (SELECT max(data_timestamp) FROM refresh_log
                                           WHERE schema_name = 'SILVER' AND table_name = 'EV_REGISTRATIONS')) AS silver,
           count(*) FILTER (first_seen <= (SELECT max(data_timestamp) FROM refresh_log
                                           WHERE schema_name = 'GOLD' AND table_name = 'FACT_EV_REGISTRATION')) AS fact
    FROM ids)
SELECT (SELECT coalesce(max(audit_id), 0) + 1 FROM run_audit) AS audit_id, 'batch_20260404_060000' AS batch_id,
       bronze AS bronze_row_count, vehicles AS bronze_minus_dupes, bronze - vehicles AS quarantine_count,
       silver AS silver_row_count, fact AS gold_fact_count,
       vehicles = silver AS reconcile_bronze_silver, silver = fact AS reconcile_silver_fact,
       ['FAIL', 'WARN', 'PASS'][1 + (vehicles = silver)::INT + (silver = fact)::INT] AS overall_status,
       CASE overall_status
            WHEN 'PASS' THEN 'All reconciliations passed.'
            WHEN 'FAIL' THEN format('Both reconciliations failed. Bronze→Silver gap: {}. Silver→Fact gap: {}',
                                    vehicles - silver, silver - fact)
            ELSE if(silver = fact, format('Bronze→Silver mismatch. Gap: {} rows. Possible refresh lag.', vehicles - silver),
                    format('Silver→Fact mismatch. Gap: {} rows. Fact DT may be refreshing.', silver - fact))
       END AS notes
FROM counts
