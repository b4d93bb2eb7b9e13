"""Structured Streaming versions of the tasks over a landing folder."""
