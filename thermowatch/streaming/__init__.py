"""Structured Streaming jobs. Each takes a `StreamJob` that specifies its input, output and checkpoint locations."""
