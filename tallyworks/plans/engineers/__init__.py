"""Engineer roster reports: seniority levels and workload per domain."""
