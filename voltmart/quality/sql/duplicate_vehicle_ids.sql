SELECT dol_vehicle_id, count(*) AS row_count, count(*) - 1 AS surplus_rows, count(DISTINCT ingested_at) AS version_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ev_registrations
WHERE dol_vehicle_id IS NOT NULL
GROUP BY dol_vehicle_id
HAVING count(*) > 1
