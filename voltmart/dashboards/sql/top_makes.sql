SELECT make, count(*) AS registration_count
FROM ev_registrations
WHERE state = 'WA' AND make IS NOT NULL
GROUP BY make
ORDER BY registration_count DESC, make
LIMIT 15
