"""Column expressions, shared by batch jobs, streams and forecasts so that they cannot drift apart.

Arguments are column names or any other SQL text; results are columns of built-in functions only.
"""
