"""Text corpus preparation for language-model training. No other part of the library depends on this package.

Operators take a DataFrame with ``doc_id`` and ``text`` columns unless documented otherwise. Operators that add columns
overwrite existing columns of the same name and preserve all others.
"""
