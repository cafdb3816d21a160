"""DataFrame operators: each takes and returns DataFrames and runs as one Spark plan."""
