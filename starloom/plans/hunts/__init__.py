"""Treasure-hunt star schema: a finds fact table with day, treasure type, user and rain dimensions."""
