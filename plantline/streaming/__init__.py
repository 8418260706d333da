"""Structured Streaming jobs: load exports as they arrive and keep results current."""
