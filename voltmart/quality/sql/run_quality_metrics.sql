SELECT TIMESTAMP '2026-04-04 06:00:00' AS measurement_time,
       if(metric_name = 'ORPHAN_FACT_COUNT', 'FACT_EV_REGISTRATION', 'EV_REGISTRATIONS') AS table_name,
       metric_name, columns_checked, metric_value::BIGINT AS metric_value
FROM (
    SELECT 'NULL_COUNT', 'dol_vehicle_id', count(*) FROM ev_registrations WHERE dol_vehicle_id IS NULL
    UNION ALL SELECT 'NULL_COUNT', 'make', count(*) FROM ev_registrations WHERE make IS NULL
    UNION ALL SELECT 'NULL_COUNT', 'county', count(*) FROM ev_registrations WHERE county IS NULL
    UNION ALL SELECT 'DUPLICATE_COUNT', 'dol_vehicle_id', count(*) FROM {{quality/duplicate_vehicle_ids}}
    UNION ALL SELECT 'ROW_COUNT', 'dol_vehicle_id', count(*) FROM ev_registrations
    UNION ALL SELECT 'FRESHNESS', 'ingested_at', date_sub('second', max(ingested_at), TIMESTAMP '2026-04-04 06:00:00')
              FROM ev_registrations
    UNION ALL SELECT 'INVALID_RANGE_COUNT', 'range_is_researched, electric_range', count(*)
              FROM {{quality/rule_violations}} WHERE rule_name = 'INVALID_RANGE'
    UNION ALL SELECT 'INVALID_MODEL_YEAR_COUNT', 'model_year', count(*)
              FROM {{quality/rule_violations}} WHERE rule_name = 'INVALID_MODEL_YEAR'
    UNION ALL SELECT 'ORPHAN_FACT_COUNT', 'vehicle_key', count(*)
              FROM {{gold/gold_fact_registration}} WHERE vehicle_key NOT IN (SELECT vehicle_key FROM {{gold/gold_dim_vehicle}})
) results (metric_name, columns_checked, metric_value)
