"""Bronze layer: full copies of every source, stored as strings so that malformed values cannot fail a load."""
