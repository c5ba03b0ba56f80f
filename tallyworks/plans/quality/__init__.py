"""Data quality for sales and transactions: rule checks, results, quarantine and gated loads."""
