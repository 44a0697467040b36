"""Sinks for bars: staging and backup directories, Parquet tables and database tables."""
