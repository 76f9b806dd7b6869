-- The landing files that can be loaded.
SELECT *,
       CASE WHEN json_valid(file_text) THEN coalesce(json_array_length(file_text, '$.data'), 0) END::BIGINT AS record_count
FROM stage_files
WHERE ends_with(file_name, '.json') AND json_valid(file_text)
