SELECT metric_name, count(*) FILTER (metric_value > 0) AS nonzero_count,
       coalesce(sum(metric_value), 0)::BIGINT AS total_value
FROM {{dashboards/recent_metric_results}}
GROUP BY metric_name
