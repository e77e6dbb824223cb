"""Structured Streaming jobs: archive landing, request volume, zone refresh."""
