"""Ingestion jobs: parse messages, validate history and merge messages into history."""
