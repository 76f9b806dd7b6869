-- One row per record. Lists count from 1, so position 21 is fields[22].
SELECT file_name, file_row_number, ingested_at, batch_id, record_index,
       CASE WHEN json_type(element) = 'ARRAY' THEN json_extract_string(element, '$[*]') END AS fields
FROM (SELECT * EXCLUDE (raw_record, elements),
             unnest(elements) AS element, generate_subscripts(elements, 1) - 1 AS record_index
      FROM {{bronze/documents}})
