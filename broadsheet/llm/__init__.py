"""Text corpus preparation for language-model training: filter, deduplicate, measure and mix.

Every operator takes a DataFrame and follows the same conventions:

- Results are per row. Duplicate rows get the same result, and empty input gives empty output.
- Null text is treated as having no words. A null ``doc_id`` sorts last.
- Other columns pass through unchanged, unless a name matches an output column, in which case the
  input column is overwritten.
- Character offsets are zero-based, and end offsets are exclusive.
"""
