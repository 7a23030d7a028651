"""I/O for tables with declared schemas, CSV files, the chart store, saved models and scratch storage."""
