WITH texts AS (SELECT fields[23] AS point_text, count(*) AS record_count FROM {{bronze/records}} GROUP BY ALL),
parsed AS (
    SELECT *, regexp_extract(point_text,
        '(?i)^ *POINT *\( *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) +([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) *\) *$',
        ['lon', 'lat']) AS numbers
    FROM texts),
judged AS (
    SELECT *, try_cast(numbers.lon AS DOUBLE) AS x, try_cast(numbers.lat AS DOUBLE) AS y,
           CASE WHEN point_text IS NULL OR point_text = '' THEN 'missing'
                WHEN x IS NULL THEN 'malformed'
                WHEN abs(x) > 180 OR abs(y) > 90 THEN 'out_of_range'
                ELSE 'ok' END AS status
    FROM parsed)
SELECT point_text, record_count, status, if(status = 'ok', x, NULL) AS lon, if(status = 'ok', y, NULL) AS lat
FROM judged
