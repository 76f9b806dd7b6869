SELECT county, make, row_number() OVER (PARTITION BY county ORDER BY count(*) DESC, make) AS make_rank,
       count(*) AS registration_count, 100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY county) AS share_pct
FROM ev_registrations
WHERE state = 'WA' AND county IS NOT NULL AND make IS NOT NULL
GROUP BY county, make
QUALIFY make_rank <= 15
