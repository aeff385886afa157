"""Reports and detections over stored events and audit tables."""
