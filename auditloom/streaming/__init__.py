"""Structured Streaming jobs whose results do not depend on batching, order or restarts."""
