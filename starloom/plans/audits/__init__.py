"""Data quality checks on the operational data that the warehouses are loaded from."""
