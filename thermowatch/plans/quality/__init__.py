"""Data quality checks for sensors, their clocks and their connections."""
