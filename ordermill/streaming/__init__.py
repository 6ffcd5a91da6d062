"""Structured Streaming: file ingestion and downstream incremental loads and aggregations.

These streams use no watermarks, because late data must never be dropped. Each produces the same
result regardless of arrival order or micro-batch boundaries, and resumes from its checkpoint.
"""
