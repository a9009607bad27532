"""Hunter analytics that the star schema cannot support, computed directly from the logs."""
