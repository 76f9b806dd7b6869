SELECT metric_name, count(*) AS result_count, coalesce(sum(measured_value), 0)::BIGINT AS total_value
FROM {{dashboards/our_metric_results}}
GROUP BY metric_name
