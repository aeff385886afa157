"""Loading and maintenance of the audit tables."""
