"""Batch loads that compose operators and write the results to the warehouse."""
