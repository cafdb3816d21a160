"""Structured Streaming jobs that keep the trade store, wallets and dashboards current."""
