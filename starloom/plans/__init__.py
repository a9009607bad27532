"""Warehouse subject areas. Each has its entry points in `jobs` and its logic in other modules.

A job takes `(spark, data_dir)` and returns a DataFrame with binary IDs formatted as hex. Jobs that
write tables also take `warehouse_dir`, which defaults to a new warehouse in scratch space.
"""
