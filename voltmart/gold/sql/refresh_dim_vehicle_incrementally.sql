SELECT * FROM (
    SELECT nullif(make, '') AS make, nullif(model, '') AS model, model_year, nullif(ev_type, '') AS ev_type,
           nullif(cafv_eligibility, '') AS cafv_eligibility,
           CASE WHEN bool_and(is_after) THEN 'inserted' WHEN bool_or(is_after) THEN 'updated' ELSE 'deleted' END AS change_type,
           max(electric_range) FILTER (NOT is_after) AS range_before, max(electric_range) FILTER (is_after) AS range_after
    FROM {{gold/before_and_after_merge}}
    GROUP BY ALL)
WHERE change_type <> 'updated' OR range_before IS DISTINCT FROM range_after
