"""Runs that change stored tables, and the store they read and write."""
