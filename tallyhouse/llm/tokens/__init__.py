"""Tokenization: encode text as token ids and decode it back."""
