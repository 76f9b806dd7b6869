-- The logged measurements of this register, with their column list as text.
SELECT *,
       CASE WHEN column_names IS NOT NULL
            THEN coalesce(array_to_string([coalesce(c, '') FOR c IN column_names], ', '), '') END AS columns_checked,
       CASE metric_name WHEN 'ROW_COUNT' THEN measured_value = 0
                        WHEN 'FRESHNESS' THEN measured_value > 3600
                        ELSE measured_value > 0 END AS is_failing
FROM metric_results
WHERE table_database = 'REGISTRY'
