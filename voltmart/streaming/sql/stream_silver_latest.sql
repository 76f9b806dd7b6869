SELECT dol_vehicle_id, county, state, make, model, cafv_eligibility, ingested_at
FROM {{silver/build_silver_registrations}}
