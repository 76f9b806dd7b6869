SELECT county, ev_type, count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after,
       100.0::DOUBLE * count_after / nullif(sum(count_after) OVER (PARTITION BY county), 0) AS pct_of_county
FROM {{gold/before_and_after_merge}}
WHERE state = 'WA'
GROUP BY county, ev_type
