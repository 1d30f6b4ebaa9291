"""Table operators. Each takes DataFrames and column names or thresholds and
returns a DataFrame; reports are tables, never prints."""
