"""Sales reports: daily totals, running totals, customer ranks and the VIP list."""
