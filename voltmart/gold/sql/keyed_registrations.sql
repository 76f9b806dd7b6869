-- Silver rows with their dimension keys; concat reads null as empty text.
SELECT *, md5(dol_vehicle_id) AS registration_key,
       md5(concat(make, '|', model, '|', model_year, '|', ev_type, '|', cafv_eligibility)) AS vehicle_key,
       md5(concat(county, '|', city, '|', state, '|', postal_code)) AS location_key,
       md5(concat(electric_utility)) AS utility_key
FROM ev_registrations
