"""Structured Streaming jobs, which apply each micro-batch to stored tables exactly once."""
