-- Silver before and after merging bronze into it.
SELECT *, false AS is_after FROM {{silver/stored_registrations}}
UNION ALL
SELECT * EXCLUDE (outcome), true FROM {{silver/merge_silver_refresh}}
