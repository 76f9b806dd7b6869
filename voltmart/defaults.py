"""Default parameters for the predefined queries.

No query reads the system clock, so results are deterministic for the same input tables.
"""

from datetime import datetime

RUN_TIME = datetime(2026, 4, 4, 6)
ALERT_TIME = datetime(2026, 4, 1)

DATABASE = "REGISTRY"
FEATURED_MAKE = "TESLA"
FEATURED_COUNTY = "King"
