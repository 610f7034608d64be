"""Query plans: each report is a function of DataFrames plus a job of (spark, root)."""
