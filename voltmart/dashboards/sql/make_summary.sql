SELECT make, sum(registration_count)::BIGINT AS registrations, avg(avg_range_miles) AS avg_range
FROM {{gold/agg_registrations_by_year_make}}
WHERE make IS NOT NULL
GROUP BY make
ORDER BY registrations DESC, make
