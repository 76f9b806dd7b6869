SELECT nullif(ev_type, '') AS ev_type, count(dol_vehicle_id) AS registrations
FROM ev_registrations
WHERE state = 'WA'
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS FIRST
