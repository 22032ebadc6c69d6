"""Structured Streaming versions of the fact build and the live reports."""
