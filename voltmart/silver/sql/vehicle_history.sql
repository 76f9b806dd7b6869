WITH sightings AS (
    SELECT dol_vehicle_id, ingested_at,
           struct_pack(vin_prefix, county, city, state, postal_code, model_year, make, model, ev_type, cafv_eligibility,
                       electric_range, base_msrp, legislative_district, lon, lat, electric_utility, census_tract) AS seen
    FROM {{silver/typed_records}}
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id, ingested_at
                               ORDER BY file_name DESC, file_row_number DESC, record_index DESC) = 1),
compared AS (
    SELECT *, seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY dol_vehicle_id ORDER BY ingested_at) AS is_new
    FROM sightings),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY dol_vehicle_id ORDER BY ingested_at) AS version_no
    FROM compared),
versions AS (
    SELECT dol_vehicle_id, version_no, min(ingested_at) AS valid_from, max(ingested_at) AS last_seen_at, first(seen) AS seen
    FROM numbered GROUP BY ALL)
SELECT dol_vehicle_id, version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY dol_vehicle_id ORDER BY version_no) AS valid_to, last_seen_at, seen.*
FROM versions
