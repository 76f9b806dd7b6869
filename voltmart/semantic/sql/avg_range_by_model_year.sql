SELECT model_year, count(*) AS vehicle_count, avg(group_range) AS avg_range
FROM {{semantic/registrations_with_group_range}}
WHERE state = 'WA' AND is_group_researched
GROUP BY model_year
