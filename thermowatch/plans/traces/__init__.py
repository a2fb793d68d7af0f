"""Load, audit, replay and compare recorded CSV traces."""
