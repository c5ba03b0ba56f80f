"""Data sources: input table definitions and sample data generators."""
