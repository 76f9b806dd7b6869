SELECT county, ev_type, count(*) AS registration_count,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY county) AS pct_of_county
FROM ev_registrations
WHERE state = 'WA'
GROUP BY county, ev_type
