SELECT county, ev_type, dense_rank() OVER (ORDER BY county) AS county_order,
       (sum(count(*)) OVER (PARTITION BY county))::BIGINT AS county_total, count(*) AS registration_count
FROM ev_registrations
WHERE state = 'WA' AND county IS NOT NULL
GROUP BY county, ev_type
QUALIFY row_number() OVER (PARTITION BY county ORDER BY count(*) DESC, ev_type NULLS LAST) <= 15
