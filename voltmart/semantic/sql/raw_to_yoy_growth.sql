WITH ev_registrations AS {{silver/build_silver_registrations}}
SELECT * FROM {{semantic/yoy_growth_pct}}
ORDER BY model_year NULLS LAST
