SELECT model_year, count(dol_vehicle_id) AS registrations
FROM ev_registrations
WHERE state = 'WA'
GROUP BY model_year
ORDER BY model_year NULLS LAST
