"""Data contract validation, JSON ingestion and enforcement on feeds."""
