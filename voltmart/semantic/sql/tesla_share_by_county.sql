SELECT nullif(county, '') AS county, count(*) AS total, count(*) FILTER (make = 'TESLA') AS tesla,
       100.0::DOUBLE * tesla / total AS tesla_share_pct
FROM ev_registrations
WHERE state = 'WA'
GROUP BY 1
HAVING total >= 10
ORDER BY 3 DESC, 1 NULLS FIRST
