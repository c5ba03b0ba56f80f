"""Table lineage derived from production flow definitions."""
