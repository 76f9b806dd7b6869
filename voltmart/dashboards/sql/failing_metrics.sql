SELECT measurement_time, table_name, metric_name, columns_checked, measured_value AS metric_value,
       measured_value > 0 AS is_nonzero, is_failing
FROM {{dashboards/our_metric_results}}
WHERE measured_value > 0 OR is_failing
