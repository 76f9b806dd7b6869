SELECT * FROM {{gold/agg_ev_type_share_by_county}}
WHERE county = 'King'
ORDER BY pct_of_county DESC, ev_type NULLS FIRST
