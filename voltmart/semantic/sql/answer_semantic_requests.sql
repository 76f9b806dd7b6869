SELECT request_id,
       nullif(CASE group_column WHEN 'county' THEN county WHEN 'city' THEN city WHEN 'state' THEN state
                                WHEN 'postal_code' THEN postal_code WHEN 'make' THEN make WHEN 'model' THEN model
                                WHEN 'model_year' THEN model_year::VARCHAR WHEN 'ev_type' THEN ev_type
                                WHEN 'cafv_eligibility' THEN cafv_eligibility END, '') AS group_value,
       if(any_value(measure_name) = 'avg_range', avg(group_range), count(dol_vehicle_id)) AS measure_value
FROM {{semantic/resolved_requests}}
JOIN {{semantic/registrations_with_group_range}}
  ON (all_states OR state = 'WA')
 AND (make_filter IS NULL OR make = make_filter)
 AND (type_filter IS NULL OR contains(ev_type, type_filter))
 AND (county_filter IS NULL OR county = county_filter)
 AND (measure_name = 'registrations' OR is_group_researched)
WHERE verdict = 'ok'
GROUP BY 1, 2
