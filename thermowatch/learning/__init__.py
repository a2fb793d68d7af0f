"""Machine learning models trained on the telemetry, for analyses that the rule-based detector cannot cover."""
