SELECT registration_key, dol_vehicle_id, vin_prefix, vehicle_key, location_key, utility_key, model_year, base_msrp,
       vehicle_location.lon AS lon, vehicle_location.lat AS lat, ingested_at
FROM {{gold/keyed_registrations}}
