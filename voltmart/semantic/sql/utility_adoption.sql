SELECT nullif(electric_utility, '') AS electric_utility, count(*) AS registration_count,
       count(*) FILTER (contains(ev_type, 'BEV')) AS bev_count, count(DISTINCT nullif(county, '')) AS county_count,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct_of_all
FROM ev_registrations
WHERE state = 'WA'
GROUP BY 1
