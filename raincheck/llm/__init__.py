"""Text corpus preprocessing for language-model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore other columns, regardless of their names.
Null text is treated as empty, and empty input produces an empty result. Nothing else in the library
imports this package.
"""
