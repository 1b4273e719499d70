"""Structured Streaming jobs over the incident update feed."""
