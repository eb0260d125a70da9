"""Every job and report as a function of a session and a folder of Parquet tables.

Jobs that write get a new warehouse on the shared storage, so the folder itself is never changed. Where SQL can
state a result, a constant beside the function does so for DuckDB, and the tests hold the two to each other.
"""
