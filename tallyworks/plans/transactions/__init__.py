"""Transaction enrichment using three rule sets, and reports on the enriched data."""
