"""Registration analyses beyond the dashboards: sketches, clustering, utility regions and range imputation."""
