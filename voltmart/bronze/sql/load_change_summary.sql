WITH versions AS (
    SELECT ingested_at, fields[22] AS id, [fields[i] FOR i IN range(9, 26)] AS content,
           count(*) OVER (PARTITION BY ingested_at, fields[22]) AS records
    FROM {{bronze/records}}
    QUALIFY row_number() OVER (PARTITION BY ingested_at, fields[22]
                               ORDER BY file_name DESC, file_row_number DESC, record_index DESC) = 1),
compared AS (SELECT *, lag(content) OVER (PARTITION BY id ORDER BY ingested_at) AS previous FROM versions)
SELECT ingested_at, coalesce(sum(records), 0)::BIGINT AS record_count, count(records) AS vehicle_count,
       count(records) FILTER (previous IS NULL) AS new_count,
       count(previous) FILTER (previous IS DISTINCT FROM content) AS changed_count,
       count(previous) FILTER (previous IS NOT DISTINCT FROM content) AS unchanged_count
FROM (SELECT DISTINCT ingested_at FROM ev_raw) LEFT JOIN compared USING (ingested_at)
GROUP BY ALL
