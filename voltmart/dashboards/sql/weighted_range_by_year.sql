SELECT model_year, sum(registration_count)::BIGINT AS total_count,
       round_even(round(10 * sum(avg_range_miles * registration_count) / sum(registration_count), 8), 0) / 10 AS avg_range
FROM {{gold/agg_registrations_by_year_make}}
WHERE avg_range_miles > 0 AND model_year IS NOT NULL
GROUP BY model_year
ORDER BY model_year
