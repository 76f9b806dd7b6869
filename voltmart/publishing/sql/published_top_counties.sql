SELECT county, registration_count, county_rank
FROM {{gold/agg_adoption_by_county}}
ORDER BY county_rank, county NULLS LAST
LIMIT 10
