"""Data sinks: Parquet writers, loads, compaction, upserts and the shared workspace."""
