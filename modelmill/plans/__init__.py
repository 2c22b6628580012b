"""End-to-end jobs, grouped by dataset.

Each job takes its sources and output directories as arguments. It is paired with a predefined
query, a function of `(spark, sf_dir)` that runs the job with standard settings on the tables at
`<sf_dir>/<table>.parquet`, writes to a new scratch directory and returns the result.
"""
