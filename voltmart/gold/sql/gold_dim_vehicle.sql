SELECT vehicle_key, nullif(make, '') AS make, nullif(model, '') AS model, model_year, nullif(ev_type, '') AS ev_type,
       nullif(r.cafv_eligibility, '') AS cafv_eligibility, max(electric_range) AS electric_range,
       bool_or(r.cafv_eligibility NOT ILIKE '%not been researched%') AS range_is_researched
FROM {{gold/keyed_registrations}} r
GROUP BY ALL
