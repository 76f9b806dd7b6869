SELECT DISTINCT utility_key, nullif(electric_utility, '') AS electric_utility
FROM {{gold/keyed_registrations}}
