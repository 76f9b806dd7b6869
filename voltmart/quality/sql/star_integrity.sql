WITH keys (table_name, key_name, key_value) AS (
    SELECT 'DIM_VEHICLE', 'vehicle_key', vehicle_key FROM {{gold/gold_dim_vehicle}}
    UNION ALL SELECT 'DIM_LOCATION', 'location_key', location_key FROM {{gold/gold_dim_location}}
    UNION ALL SELECT 'DIM_UTILITY', 'utility_key', utility_key FROM {{gold/gold_dim_utility}}
    UNION ALL SELECT 'FACT_EV_REGISTRATION', 'dol_vehicle_id', dol_vehicle_id FROM ev_registrations),
links AS (
    FROM (SELECT vehicle_key, location_key, utility_key FROM {{gold/gold_fact_registration}})
    UNPIVOT (key_value FOR key_name IN (vehicle_key, location_key, utility_key))),
faults (metric_name, columns_checked, key_value) AS (
    SELECT 'DUPLICATE_COUNT', key_name, key_value FROM keys GROUP BY key_name, key_value HAVING count(key_value) > 1
    UNION ALL SELECT 'ORPHAN_FACT_COUNT', key_name, key_value FROM links ANTI JOIN keys USING (key_name, key_value)),
checks (table_name, metric_name, columns_checked) AS (
    VALUES ('DIM_VEHICLE', 'DUPLICATE_COUNT', 'vehicle_key'),
           ('DIM_LOCATION', 'DUPLICATE_COUNT', 'location_key'),
           ('DIM_UTILITY', 'DUPLICATE_COUNT', 'utility_key'),
           ('FACT_EV_REGISTRATION', 'DUPLICATE_COUNT', 'dol_vehicle_id'),
           ('FACT_EV_REGISTRATION', 'ORPHAN_FACT_COUNT', 'vehicle_key'),
           ('FACT_EV_REGISTRATION', 'ORPHAN_FACT_COUNT', 'location_key'),
           ('FACT_EV_REGISTRATION', 'ORPHAN_FACT_COUNT', 'utility_key'))
SELECT table_name, metric_name, columns_checked, count(key_value) AS metric_value
FROM checks LEFT JOIN faults USING (metric_name, columns_checked)
GROUP BY ALL
