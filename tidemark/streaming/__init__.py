"""Structured Streaming jobs that keep report tables current as extracts arrive."""
