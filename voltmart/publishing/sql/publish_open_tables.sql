SELECT 'agg_registrations_by_year_make' AS table_name, count(*) AS row_count,
       coalesce(sum(registration_count), 0)::BIGINT AS registration_total
FROM {{gold/agg_registrations_by_year_make}}
UNION ALL
SELECT 'agg_adoption_by_county', count(*), coalesce(sum(registration_count), 0)::BIGINT
FROM {{gold/agg_adoption_by_county}}
UNION ALL
SELECT 'agg_ev_type_share_by_county', count(*), coalesce(sum(registration_count), 0)::BIGINT
FROM {{gold/agg_ev_type_share_by_county}}
