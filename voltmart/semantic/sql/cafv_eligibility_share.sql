SELECT nullif(cafv_eligibility, '') AS cafv_eligibility, count(*) AS cnt,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct_of_all
FROM ev_registrations
WHERE state = 'WA'
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS FIRST
