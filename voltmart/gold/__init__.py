"""Gold layer: the star schema and the aggregates consumed by dashboards and partners."""
