"""Hourly weather per city, fetched month by month from a remote archive."""
