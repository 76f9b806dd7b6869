WITH records AS (SELECT ingested_at, fields[22] AS id FROM {{bronze/records}}),
ids AS (SELECT min(ingested_at) AS first_seen FROM records GROUP BY id),
checks AS (
    SELECT ingested_at, ingested_at + INTERVAL 10 MINUTE AS checked_at FROM (SELECT DISTINCT ingested_at FROM ev_raw)),
times AS (
    SELECT *,
           (SELECT max(data_timestamp) FROM refresh_log
            WHERE logged_at <= checked_at AND schema_name = 'SILVER' AND table_name = 'EV_REGISTRATIONS') AS silver_time,
           (SELECT max(data_timestamp) FROM refresh_log
            WHERE logged_at <= checked_at AND schema_name = 'GOLD' AND table_name = 'FACT_EV_REGISTRATION') AS fact_time
    FROM checks),
counts AS (
    SELECT ingested_at,
           (SELECT count(*) FROM records r WHERE r.ingested_at <= checked_at) AS bronze_row_count,
           (SELECT count(*) FROM ids WHERE first_seen <= checked_at) AS bronze_minus_dupes,
           (SELECT count(*) FROM ids WHERE first_seen <= silver_time) AS silver_row_count,
           (SELECT count(*) FROM ids WHERE first_seen <= fact_time) AS gold_fact_count
    FROM times)
SELECT *, ['FAIL', 'WARN', 'PASS'][1 + (bronze_minus_dupes = silver_row_count)::INT
                                     + (silver_row_count = gold_fact_count)::INT] AS overall_status
FROM counts
