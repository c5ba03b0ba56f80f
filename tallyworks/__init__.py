"""Sales reporting, transaction enrichment, data contracts and table loads on Spark."""

__version__ = "0.1.0"
