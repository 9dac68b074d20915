"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity."""
