SELECT bev_total, phev_total,
       round_even(1000.0::DOUBLE * bev_total / nullif(bev_total + phev_total, 0), 0) / 10 AS bev_pct
FROM (SELECT count(*) FILTER (contains(ev_type, 'BEV')) AS bev_total, count(*) FILTER (contains(ev_type, 'PHEV')) AS phev_total
      FROM ev_registrations
      WHERE state = 'WA' AND model_year IS NOT NULL)
