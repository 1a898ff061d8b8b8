"""Structured Streaming jobs.

The `start_*` functions start a query that keeps `Warehouse` tables up to date. The `stream_*`
functions run such a query over all available data in an input folder and return the final table.
"""
