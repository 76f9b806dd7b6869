WITH keyed AS {{gold/keyed_registrations}},
combinations AS (
    SELECT 'vehicle' AS dimension, vehicle_key AS hash_key, [make, model, model_year::VARCHAR, ev_type, cafv_eligibility] AS stored
    FROM keyed
    UNION ALL
    SELECT 'location', location_key, [county, city, state, postal_code] FROM keyed)
SELECT dimension, hash_key, count(DISTINCT stored) AS variant_count, count(*) AS row_count,
       if(count(DISTINCT [coalesce(v, '') FOR v IN stored]) = 1, 'null_or_empty', 'separator') AS cause
FROM combinations
GROUP BY dimension, hash_key
HAVING variant_count > 1
