"""Readers, CSV ingest, sinks and staging of track tables."""
