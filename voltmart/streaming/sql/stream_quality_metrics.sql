WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY ingested_at, dol_vehicle_id) AS same_id FROM {{silver/typed_records}})
SELECT ingested_at, count(record_index) AS row_count,
       count(record_index) FILTER (dol_vehicle_id IS NULL) AS null_id_count,
       count(record_index) FILTER (make IS NULL) AS null_make_count,
       count(record_index) FILTER (county IS NULL) AS null_county_count,
       count(DISTINCT dol_vehicle_id) FILTER (same_id > 1) AS duplicate_count,
       count(*) FILTER (range_is_researched AND electric_range <= 0) AS invalid_range_count,
       count(*) FILTER (model_year NOT BETWEEN 1990 AND 2028) AS invalid_model_year_count
FROM (SELECT DISTINCT ingested_at FROM ev_raw) LEFT JOIN records USING (ingested_at)
GROUP BY ingested_at
