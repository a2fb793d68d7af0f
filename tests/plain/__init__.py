"""Reference implementations of the batch jobs for the synthetic fleet, computed row by row in pure Python without SQL."""
