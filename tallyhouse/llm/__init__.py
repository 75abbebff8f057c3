"""Text preprocessing for LLM training: extraction, filtering, deduplication, formatting and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Empty input produces an empty result.
- Functions named ``drop_*`` preserve all input columns, regardless of their names. Other functions
  return only their documented columns and ignore extra input columns.
"""
