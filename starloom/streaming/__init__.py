"""Structured Streaming versions of the fact build and running totals."""
