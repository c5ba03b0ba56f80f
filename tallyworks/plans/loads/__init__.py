"""Config-driven loads, monthly loads, upserts and file compaction."""
