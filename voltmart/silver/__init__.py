"""Silver layer: one typed, cleaned row per vehicle, from its latest record."""
