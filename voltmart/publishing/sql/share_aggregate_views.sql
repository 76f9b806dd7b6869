SELECT view_name, model_year, make, county, ev_type, registration_count
FROM (SELECT 'sv_agg_registrations_by_year_make' AS view_name, * FROM {{gold/agg_registrations_by_year_make}}
      UNION ALL BY NAME
      SELECT 'sv_agg_adoption_by_county' AS view_name, * FROM {{gold/agg_adoption_by_county}}
      UNION ALL BY NAME
      SELECT 'sv_agg_ev_type_share_by_county' AS view_name, * FROM {{gold/agg_ev_type_share_by_county}})
