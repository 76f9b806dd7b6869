-- Every bronze record, typed.
WITH parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                 THEN try_cast(try_cast(text AS DECIMAL(38, 0)) AS BIGINT) END
            FOR text IN [fields[14], fields[19], fields[20], fields[21]]] AS numbers,
           regexp_extract(fields[23],
               '(?i)^ *POINT *\( *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) +([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) *\) *$',
               ['lon', 'lat']) AS point,
           try_cast(point['lon'] AS DOUBLE) AS x, try_cast(point['lat'] AS DOUBLE) AS y
    FROM {{bronze/records}})
SELECT fields[22] AS dol_vehicle_id, fields[9] AS vin_prefix, fields[10] AS county, fields[11] AS city,
       fields[12] AS state, fields[13] AS postal_code, numbers[1] AS model_year,
       upper(trim(fields[15], ' ')) AS make, fields[16] AS model, fields[17] AS ev_type,
       fields[18] AS cafv_eligibility, numbers[2] AS electric_range, nullif(numbers[3], 0) AS base_msrp,
       numbers[4] AS legislative_district,
       if(abs(x) <= 180 AND abs(y) <= 90, x, NULL) AS lon, if(abs(x) <= 180 AND abs(y) <= 90, y, NULL) AS lat,
       fields[24] AS electric_utility, fields[25] AS census_tract,
       fields[18] NOT ILIKE '%not been researched%' AS range_is_researched, fields[12] = 'WA' AS is_wa_registration,
       ingested_at, file_name, file_row_number, record_index
FROM parsed
