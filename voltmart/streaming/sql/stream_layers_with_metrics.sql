WITH merged AS {{silver/merged_registrations}}
FROM (
    WITH ev_registrations AS (FROM merged)
    SELECT * EXCLUDE (measurement_time) FROM {{quality/run_quality_metrics}}
    UNION ALL SELECT 'FACT_EV_REGISTRATION', 'ROW_COUNT', '', count(*) FROM {{gold/gold_fact_registration}}
    UNION ALL SELECT 'DIM_VEHICLE', 'ROW_COUNT', '', count(*) FROM {{gold/gold_dim_vehicle}}
    UNION ALL SELECT 'DIM_LOCATION', 'ROW_COUNT', '', count(*) FROM {{gold/gold_dim_location}}
    UNION ALL SELECT 'DIM_UTILITY', 'ROW_COUNT', '', count(*) FROM {{gold/gold_dim_utility}}
    UNION ALL SELECT 'AGG_REGISTRATIONS_BY_YEAR_MAKE', 'ROW_COUNT', '', count(*) FROM {{gold/agg_registrations_by_year_make}}
    UNION ALL SELECT 'AGG_ADOPTION_BY_COUNTY', 'ROW_COUNT', '', count(*) FROM {{gold/agg_adoption_by_county}}
    UNION ALL SELECT 'AGG_EV_TYPE_SHARE_BY_COUNTY', 'ROW_COUNT', '', count(*) FROM {{gold/agg_ev_type_share_by_county}})
