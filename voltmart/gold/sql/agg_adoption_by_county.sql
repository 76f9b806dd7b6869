SELECT county, count(*) AS registration_count, count(DISTINCT make) AS unique_makes,
       count(DISTINCT model) AS unique_models, min(model_year) AS earliest_year, max(model_year) AS latest_year,
       rank() OVER (ORDER BY count(*) DESC) AS county_rank
FROM ev_registrations
WHERE state = 'WA'
GROUP BY county
