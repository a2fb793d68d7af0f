"""Datasets derived from clean history for charts, archives and other tools."""
