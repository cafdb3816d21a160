"""Column expressions shared by the jobs: rounding, text formats, tiers, 256-bit words, day counts."""
