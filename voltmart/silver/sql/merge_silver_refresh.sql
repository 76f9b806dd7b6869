WITH candidates AS (
    SELECT *, true AS is_stored FROM {{silver/stored_registrations}}
    UNION ALL
    SELECT * EXCLUDE (range_is_researched, is_wa_registration), false FROM {{silver/build_silver_registrations}})
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN count(*) OVER (PARTITION BY dol_vehicle_id) = 2 THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY ingested_at DESC, is_stored DESC) = 1
