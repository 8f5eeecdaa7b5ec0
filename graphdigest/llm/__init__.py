"""Operators that prepare a text corpus for language model training.

All operators take documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and long texts are never truncated.
- Each row is one document. Duplicate rows and rows with a null ID get no special handling.
- Operators that return documents pass extra columns through. Output columns overwrite those with the same name.
- Empty input produces an empty DataFrame with the usual schema.
"""
