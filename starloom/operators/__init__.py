"""Reusable, table-agnostic warehouse operators that take and return DataFrames."""
