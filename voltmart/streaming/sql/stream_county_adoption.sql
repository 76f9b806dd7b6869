SELECT county, count(*) AS registration_count, rank() OVER (ORDER BY count(*) DESC) AS county_rank
FROM {{silver/build_silver_registrations}}
WHERE state = 'WA'
GROUP BY county
