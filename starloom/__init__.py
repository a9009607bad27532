"""Starloom: load and query dimensional data warehouses with PySpark."""

__version__ = "0.1.0"
