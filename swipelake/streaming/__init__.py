"""Structured Streaming jobs that consume the live feed and the landing directory."""
