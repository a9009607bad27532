"""Treasures and their stages: document export, routes, trails and ranking."""
