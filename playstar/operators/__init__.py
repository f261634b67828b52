"""Reusable DataFrame operators.  Each is a pure function from DataFrames to a
DataFrame and takes column names as arguments; none knows about music."""
