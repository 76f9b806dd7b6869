SELECT 'INVALID_RANGE' AS rule_name, dol_vehicle_id, make, model, ingested_at, electric_range AS bad_value
FROM ev_registrations
WHERE cafv_eligibility NOT ILIKE '%not been researched%' AND electric_range <= 0
UNION ALL
SELECT 'INVALID_MODEL_YEAR', dol_vehicle_id, make, model, ingested_at, model_year
FROM ev_registrations
WHERE model_year NOT BETWEEN 1990 AND 2028
