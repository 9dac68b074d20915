"""Classify text quality using fixed thresholds and a decision list trained on labelled examples."""
