WITH sides AS {{gold/before_and_after_merge}},
facts AS (WITH ev_registrations AS (FROM sides) FROM {{gold/keyed_registrations}})
SELECT new.dol_vehicle_id, if(old.is_after IS NULL, 'inserted', 'updated') AS change_type, new.registration_key,
       new.vehicle_key, new.location_key, new.utility_key, new.ingested_at,
       old.vehicle_key AS old_vehicle_key, old.location_key AS old_location_key
FROM (FROM facts WHERE is_after) new
LEFT JOIN (FROM facts WHERE NOT is_after) old ON new.dol_vehicle_id IS NOT DISTINCT FROM old.dol_vehicle_id
WHERE new.ingested_at IS DISTINCT FROM old.ingested_at
