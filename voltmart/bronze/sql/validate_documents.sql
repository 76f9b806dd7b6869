WITH counted AS (
    SELECT file_name, file_row_number, ingested_at, raw_record, elements,
           coalesce(len(elements), 0) AS record_count,
           coalesce(len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'ARRAY']), 0) AS non_array_count,
           coalesce(len([e FOR e IN elements IF json_type(e) = 'ARRAY' AND json_array_length(e) < 25]), 0) AS short_count,
           coalesce(len([e FOR e IN elements IF json_array_length(e) >= 25
                         AND NOT regexp_full_match(coalesce(json_extract_string(e, '$[21]'), ''), '[0-9]+')]), 0) AS bad_id_count
    FROM {{bronze/documents}})
SELECT DISTINCT file_name, file_row_number, ingested_at,
       CASE WHEN json_valid(raw_record) IS NOT TRUE THEN 'not_json'
            WHEN elements IS NULL THEN 'no_data'
            WHEN record_count = 0 THEN 'empty'
            WHEN non_array_count + short_count + bad_id_count > 0 THEN 'bad_records'
            ELSE 'ok' END AS verdict,
       record_count, non_array_count, short_count, bad_id_count
FROM counted
