"""CLI entry point for `python -m thermowatch` and spark-submit."""

from thermowatch.cli import main

main()
