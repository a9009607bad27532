"""Datasets and sheets for the survey response dashboard."""
