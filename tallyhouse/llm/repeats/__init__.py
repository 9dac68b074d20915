"""Find and remove repeated passages in a corpus, using suffix trees for words and radix sort for bytes.

A window is a fixed number of consecutive words or bytes. Throughout, a run ``(doc_id, start, windows)``
identifies the windows that start at ``start`` and at the next ``windows - 1`` positions.
"""
