"""The analyses: each takes DataFrames and returns the DataFrame of one question."""
