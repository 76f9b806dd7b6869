SELECT measurement_time, metric_database || '.' || metric_schema || '.' || metric_name AS dmf_name, metric_name,
       table_schema || '.' || table_name AS target_table, columns_checked, measured_value AS metric_value
FROM {{dashboards/our_metric_results}}
ORDER BY measurement_time DESC, metric_name, target_table NULLS LAST, columns_checked NULLS LAST,
         dmf_name NULLS LAST, metric_value NULLS LAST
LIMIT 100
