"""Sinks that stay consistent when a job is interrupted, retried or rerun."""
