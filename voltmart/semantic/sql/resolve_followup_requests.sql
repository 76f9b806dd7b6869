WITH completed AS (
    SELECT request_id,
           last_value(measure_term IGNORE NULLS) OVER earlier AS measure_term,
           last_value(group_term IGNORE NULLS) OVER earlier AS group_term,
           last_value(make_filter IGNORE NULLS) OVER earlier AS make_filter,
           last_value(type_filter IGNORE NULLS) OVER earlier AS type_filter,
           last_value(county_filter IGNORE NULLS) OVER earlier AS county_filter,
           last_value(all_states IGNORE NULLS) OVER earlier AS all_states
    FROM semantic_requests
    WINDOW earlier AS (PARTITION BY session_id ORDER BY turn, request_id))
SELECT * FROM (WITH semantic_requests AS (FROM completed) FROM {{semantic/resolved_requests}})
