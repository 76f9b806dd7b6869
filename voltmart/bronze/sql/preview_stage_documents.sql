SELECT file_name, file_text AS document, record_count
FROM {{bronze/valid_exports}}
ORDER BY file_name
LIMIT 5
