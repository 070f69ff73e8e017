"""Data sources: message topics, order exports and directories of Parquet tables."""
