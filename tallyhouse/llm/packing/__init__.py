"""Pack documents into fixed-length training sequences using non-negative least squares on their length histogram."""
