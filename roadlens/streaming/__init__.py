"""Structured Streaming monitor of the live feed."""
