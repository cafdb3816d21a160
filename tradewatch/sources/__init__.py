"""Readers: stored tables and landed raw inputs, always with an explicit schema."""
