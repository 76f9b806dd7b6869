WITH described AS (
    SELECT dol_vehicle_id, state, if(is_group_researched, group_range, NULL) AS miles,
           [county, city, postal_code, (max(legislative_district) OVER place)::VARCHAR, max(census_tract) OVER place,
            make, model, model_year::VARCHAR, ev_type, cafv_eligibility, electric_utility] AS texts
    FROM {{semantic/registrations_with_group_range}}
    WINDOW place AS (PARTITION BY concat(county), concat(city), concat(state), concat(postal_code))),
groupings AS (
    SELECT unnest(range(1, 12)) AS number,
           unnest(['county', 'city', 'postal_code', 'legislative_district', 'census_tract', 'make', 'model',
                   'model_year', 'ev_type', 'cafv_eligibility', 'electric_utility']) AS name),
cuts (first_number, first_group, second_number, second_group) AS (
    SELECT *, NULL, NULL FROM groupings
    UNION ALL SELECT * FROM groupings a JOIN groupings b ON a.number < b.number)
SELECT first_group, nullif(texts[first_number], '') AS first_value,
       second_group, nullif(texts[second_number], '') AS second_value,
       count(dol_vehicle_id) AS registrations, avg(miles) AS avg_range
FROM described, cuts
WHERE state = 'WA'
GROUP BY ALL
