"""Structured Streaming jobs over the match feed and the corrections stream."""
