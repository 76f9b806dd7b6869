SELECT request_id, verdict, if(verdict LIKE '%measure', measure_term, group_term) AS term,
       CASE verdict WHEN 'forbidden_measure' THEN 'the list price is missing for nearly all vehicles'
                    WHEN 'unknown_measure' THEN 'the model has no such measure'
                    WHEN 'forbidden_group' THEN 'the load time says nothing about when a vehicle was registered'
                    ELSE 'the model has no such column to group by' END AS reason
FROM {{semantic/resolved_requests}} JOIN semantic_requests USING (request_id)
WHERE verdict <> 'ok'
