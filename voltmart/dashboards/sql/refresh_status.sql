SELECT schema_name, table_name, target_lag, refresh_mode, scheduling_state,
       max(data_timestamp) OVER (PARTITION BY schema_name, table_name) AS data_timestamp
FROM refresh_log
QUALIFY row_number() OVER (PARTITION BY schema_name, table_name ORDER BY logged_at DESC, refresh_id DESC) = 1
