"""Structured Streaming versions of the matchers and feed-hygiene jobs."""
