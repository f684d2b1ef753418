"""Reports on messages and dead letters. Each report takes DataFrames and returns a DataFrame."""
