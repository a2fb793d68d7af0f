"""Per-device settings: their change feed, their history, and values derived from the readings."""
