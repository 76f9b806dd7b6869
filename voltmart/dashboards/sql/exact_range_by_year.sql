SELECT model_year, count(*) AS researched_count, avg(electric_range) AS avg_range
FROM ev_registrations
WHERE state = 'WA' AND cafv_eligibility NOT ILIKE '%not been researched%' AND electric_range IS NOT NULL
GROUP BY model_year
