WITH counties AS {{gold/agg_adoption_by_county}}
SELECT coalesce(sum(registration_count), 0)::BIGINT AS total_registrations, count(*) AS county_count,
       (SELECT count(DISTINCT make) FROM ev_registrations WHERE state = 'WA') AS make_count,
       if(count(*) = 0, 'N/A', first(county ORDER BY county_rank, county NULLS LAST)) AS top_county
FROM counties
