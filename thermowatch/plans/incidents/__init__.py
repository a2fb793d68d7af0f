"""Evaluate the detector and the equipment against the staff logbook."""
