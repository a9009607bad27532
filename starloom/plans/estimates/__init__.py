"""Approximate aggregates using sketches: bounded-size, mergeable summaries of all input rows."""
