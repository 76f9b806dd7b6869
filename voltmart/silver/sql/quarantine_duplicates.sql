SELECT fields[22] AS dol_vehicle_id, file_name, file_row_number, ingested_at, record_index,
       max(ingested_at) OVER (PARTITION BY fields[22]) AS kept_ingested_at,
       if(kept_ingested_at > ingested_at, 'superseded', 'same_load') AS reason
FROM {{bronze/records}}
QUALIFY row_number() OVER (PARTITION BY fields[22]
                           ORDER BY ingested_at DESC, file_name DESC, file_row_number DESC, record_index DESC) > 1
