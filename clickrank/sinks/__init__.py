"""Data sinks: the warehouse catalog, Parquet tables and the serving store."""
