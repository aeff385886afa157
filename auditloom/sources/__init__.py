"""Readers for event tables and streams, landed JSON-lines files and YAML rule files."""
