"""Near-duplicate detection using SimHash fingerprints, matched through Golay-code fuzzy hashing."""
