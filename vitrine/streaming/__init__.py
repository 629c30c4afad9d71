"""Structured Streaming forms of the feedback and scoring jobs."""
