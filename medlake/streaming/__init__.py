"""Structured Streaming jobs over page files arriving in the raw zone."""
