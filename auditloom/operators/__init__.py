"""Event processing stages: decoding, field extraction, rule matching and audit row generation."""
