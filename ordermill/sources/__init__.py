"""Data sources and sinks: CSV feeds, stored tables and scratch space."""
