SELECT table_schema, table_name, metric_name, columns_checked, measurement_time, measured_value AS metric_value, is_failing
FROM {{dashboards/our_metric_results}}
WHERE measured_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_schema, table_name, metric_name, columns_checked
                           ORDER BY measurement_time DESC, measured_value DESC) = 1
