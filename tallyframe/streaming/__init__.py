"""Structured Streaming jobs that keep shop aggregates current as rows arrive."""
