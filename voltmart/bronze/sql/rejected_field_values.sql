SELECT field_name, raw_value, count(*) AS record_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (SELECT ingested_at,
             unnest(['model_year', 'electric_range', 'base_msrp', 'legislative_district']) AS field_name,
             unnest([fields[14], fields[19], fields[20], fields[21]]) AS raw_value
      FROM {{bronze/records}})
WHERE raw_value IS NOT NULL
  AND NOT (regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
           AND try_cast(try_cast(raw_value AS DECIMAL(38, 0)) AS BIGINT) IS NOT NULL)
GROUP BY ALL
