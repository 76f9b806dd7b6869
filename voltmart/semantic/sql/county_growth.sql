WITH years AS (
    SELECT nullif(county, '') AS county, model_year, count(dol_vehicle_id) AS registrations
    FROM ev_registrations
    WHERE state = 'WA' AND model_year IS NOT NULL
    GROUP BY ALL)
SELECT *, lag(registrations) OVER by_year AS prev_year_registrations,
       round(1000.0::DOUBLE * (registrations - prev_year_registrations) / nullif(prev_year_registrations, 0)) / 10 AS yoy_growth_pct,
       (sum(registrations) OVER by_year)::BIGINT AS running_total
FROM years
WINDOW by_year AS (PARTITION BY county ORDER BY model_year)
