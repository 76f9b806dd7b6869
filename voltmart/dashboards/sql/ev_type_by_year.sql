WITH pairs AS (
    SELECT model_year, ev_type, count(*) AS n
    FROM ev_registrations
    WHERE state = 'WA' AND model_year IS NOT NULL AND ev_type IS NOT NULL
    GROUP BY ALL),
grid AS (SELECT model_year, unnest((SELECT list(DISTINCT ev_type) FROM pairs)) AS ev_type FROM pairs GROUP BY model_year)
SELECT model_year, ev_type, coalesce(n, 0) AS registration_count
FROM grid LEFT JOIN pairs USING (model_year, ev_type)
ORDER BY model_year, ev_type
