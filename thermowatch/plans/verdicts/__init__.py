"""Run the detector over stored history and backtest its settings."""
