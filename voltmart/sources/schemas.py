"""Schemas of the library's input tables, keyed by table name."""

SCHEMAS = {
    "stage_files": "file_name string, modified_at timestamp_ntz, file_text string",
    "ev_raw": """
        raw_record string, file_name string, file_row_number bigint,
        ingested_at timestamp_ntz, batch_id string""",
    "ev_registrations": """
        dol_vehicle_id string, vin_prefix string, county string, city string, state string,
        postal_code string, model_year bigint, make string, model string, ev_type string,
        cafv_eligibility string, electric_range bigint, base_msrp bigint, legislative_district bigint,
        vehicle_location struct<lon: double, lat: double>, electric_utility string,
        census_tract string, ingested_at timestamp_ntz""",
    "run_audit": """
        audit_id bigint, batch_id string, run_timestamp timestamp_ntz, bronze_row_count bigint,
        silver_row_count bigint, quarantine_count bigint, gold_fact_count bigint,
        bronze_minus_dupes bigint, reconcile_bronze_silver boolean, reconcile_silver_fact boolean,
        overall_status string, notes string""",
    "metric_results": """
        measurement_time timestamp_ntz, metric_database string, metric_schema string,
        metric_name string, table_database string, table_schema string, table_name string,
        column_names array<string>, measured_value bigint""",
    "refresh_log": """
        refresh_id bigint, table_name string, schema_name string, target_lag string,
        refresh_mode string, scheduling_state string, data_timestamp timestamp_ntz,
        logged_at timestamp_ntz""",
    "semantic_requests": """
        request_id bigint, session_id bigint, turn bigint, measure_term string, group_term string,
        make_filter string, type_filter string, county_filter string, all_states boolean""",
    "analyst_questions": """
        question_id bigint, conversation_id bigint, asked_at timestamp_ntz, question string,
        topic string""",
}
