"""Data sources and sinks: files, databases, web services and the warehouse."""
