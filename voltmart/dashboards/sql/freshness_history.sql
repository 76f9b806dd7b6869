SELECT measurement_time, table_database, measured_value AS staleness_seconds,
       if(measured_value > 3600, 'STALE (>60 min)', 'FRESH') AS status
FROM metric_results
WHERE metric_name = 'FRESHNESS' AND table_name = 'EV_REGISTRATIONS'
ORDER BY measurement_time DESC
