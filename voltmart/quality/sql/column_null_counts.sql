WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ev_registrations) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
counts AS (SELECT column_name, count(*) AS n, count(*) FILTER (cell IS NULL) AS missing, count(*) FILTER (cell = '') AS blank
           FROM cells GROUP BY ALL)
SELECT column_name, coalesce(n, 0) AS row_count, coalesce(missing, 0) AS null_count, coalesce(blank, 0) AS empty_count,
       100.0::DOUBLE * missing / n AS null_pct
FROM (SELECT column_name FROM (DESCRIBE ev_registrations)) LEFT JOIN counts USING (column_name)
