"""The catalog of data products, flows and connection configs."""
