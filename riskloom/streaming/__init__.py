"""Structured Streaming jobs: landing, labelling, scoring and stateful statistics."""
