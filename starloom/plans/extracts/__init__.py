"""Data ingestion from the operational database and delivered files."""
