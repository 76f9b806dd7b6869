-- Silver after the merge, with the columns of the stored table.
SELECT * EXCLUDE (lon, lat, outcome), struct_pack(lon, lat) AS vehicle_location FROM {{silver/merge_silver_refresh}}
