"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Texts are never truncated.
- Reports return one row per input row, including duplicate rows and null ids. Empty input produces an empty report.
- Extra columns are ignored by reports and passed through unchanged by filters, regardless of their names.
"""
