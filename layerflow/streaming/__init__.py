"""Structured Streaming jobs of the trip pipeline."""
