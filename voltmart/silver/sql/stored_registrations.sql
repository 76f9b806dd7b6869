-- The newest stored row of each vehicle id.
SELECT dol_vehicle_id, vin_prefix, county, city, state, postal_code, model_year, make, model, ev_type,
       cafv_eligibility, electric_range, base_msrp, legislative_district,
       vehicle_location.lon AS lon, vehicle_location.lat AS lat, electric_utility, census_tract, ingested_at
FROM ev_registrations
QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY ingested_at DESC) = 1
