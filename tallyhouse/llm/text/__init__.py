"""Vectorized text processing on flat NumPy arrays, avoiding Python loops over bytes or words."""
