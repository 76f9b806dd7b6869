-- Each request, as it stands, in the model's own names.
WITH terms AS (
    SELECT *, coalesce(lower(trim(measure_term, ' ')), 'registrations') AS measure_name, lower(trim(group_term, ' ')) AS term
    FROM semantic_requests)
SELECT request_id, measure_name,
       CASE WHEN term IN ('county', 'region', 'area') THEN 'county'
            WHEN term IN ('city', 'town') THEN 'city'
            WHEN term = 'state' THEN 'state'
            WHEN term IN ('postal_code', 'zip', 'zip_code') THEN 'postal_code'
            WHEN term IN ('make', 'manufacturer', 'brand', 'oem', 'automaker') THEN 'make'
            WHEN term IN ('model', 'vehicle_model', 'car_model') THEN 'model'
            WHEN term IN ('model_year', 'year', 'vehicle_year') THEN 'model_year'
            WHEN term IN ('ev_type', 'electric_vehicle_type', 'powertrain') THEN 'ev_type'
            WHEN term IN ('cafv_eligibility', 'eligibility', 'incentive_eligibility') THEN 'cafv_eligibility'
       END AS group_column,
       upper(trim(make_filter, ' ')) AS make_filter, type_filter, county_filter, coalesce(all_states, false) AS all_states,
       CASE WHEN measure_name = 'avg_msrp' THEN 'forbidden_measure'
            WHEN measure_name NOT IN ('registrations', 'avg_range') THEN 'unknown_measure'
            WHEN term = 'ingested_at' THEN 'forbidden_group'
            WHEN term IS NOT NULL AND group_column IS NULL THEN 'unknown_group'
            ELSE 'ok' END AS verdict
FROM terms
