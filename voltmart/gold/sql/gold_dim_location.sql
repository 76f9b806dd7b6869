SELECT location_key, nullif(county, '') AS county, nullif(city, '') AS city, nullif(r.state, '') AS state,
       nullif(postal_code, '') AS postal_code, max(legislative_district) AS legislative_district,
       max(census_tract) AS census_tract, bool_or(r.state = 'WA') AS is_wa_registration
FROM {{gold/keyed_registrations}} r
GROUP BY ALL
