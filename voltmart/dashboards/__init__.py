"""Tables and KPIs for the insights and data quality dashboards."""
