SELECT model_year, make, ev_type, count(*) AS registration_count,
       count(electric_range) FILTER (cafv_eligibility NOT ILIKE '%not been researched%') AS researched_count,
       avg(electric_range) FILTER (cafv_eligibility NOT ILIKE '%not been researched%') AS avg_range_miles,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY model_year) AS pct_of_year
FROM ev_registrations
WHERE state = 'WA'
GROUP BY model_year, make, ev_type
