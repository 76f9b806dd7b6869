SELECT * EXCLUDE (file_name, file_row_number, record_index)
FROM {{silver/typed_records}}
QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id
                           ORDER BY ingested_at DESC, file_name DESC, file_row_number DESC, record_index DESC) = 1
