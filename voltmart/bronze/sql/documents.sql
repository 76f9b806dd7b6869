-- Bronze rows with the elements of their data array, null without one.
SELECT *,
       CASE WHEN json_valid(raw_record) THEN
            CASE WHEN json_type(raw_record, '$.data') = 'ARRAY' THEN json_extract(raw_record, '$.data[*]') END
       END AS elements
FROM ev_raw
