SELECT file_name, file_row_number, ingested_at, batch_id, record_index, len(fields) AS field_count,
       fields[22] AS dol_vehicle_id, fields[10] AS county, fields[14] AS model_year_text, fields[15] AS make_text
FROM {{bronze/records}}
