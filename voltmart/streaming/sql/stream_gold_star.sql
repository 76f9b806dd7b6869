SELECT location_key, nullif(county, '') AS county, nullif(city, '') AS city, nullif(state, '') AS state,
       nullif(postal_code, '') AS postal_code, max(legislative_district) AS legislative_district,
       max(census_tract) AS census_tract, count(*) AS fact_rows
FROM {{gold/keyed_registrations}}
GROUP BY ALL
