SELECT included_rows, excluded_rows,
       coalesce(round_even(1000.0::DOUBLE * excluded_rows / nullif(included_rows + excluded_rows, 0), 0) / 10, 0) AS exclusion_pct
FROM (SELECT coalesce(sum(registration_count) FILTER (avg_range_miles > 0), 0)::BIGINT AS included_rows,
             coalesce(sum(registration_count) FILTER (coalesce(avg_range_miles, 0) = 0), 0)::BIGINT AS excluded_rows
      FROM {{gold/agg_registrations_by_year_make}})
