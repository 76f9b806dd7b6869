SELECT model_year, registrations, prev_year_registrations,
       round(1000.0::DOUBLE * (registrations - prev_year_registrations) / nullif(prev_year_registrations, 0)) / 10 AS yoy_growth_pct
FROM (SELECT *, lag(registrations) OVER (ORDER BY model_year NULLS LAST) AS prev_year_registrations
      FROM {{semantic/registrations_by_model_year}})
ORDER BY model_year NULLS LAST
