"""Column expressions: time arithmetic, strict text parsing and the detector's rules."""
