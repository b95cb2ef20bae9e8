"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer `doc_id` and a `text` column, and handles edge cases the same way:

- Null text is treated as an empty string. Rows with a null `doc_id` can't be referenced and are dropped.
- Columns that an operator doesn't use are ignored, so they can't collide with its internal columns.
- Texts are never truncated, regardless of length. Empty input produces empty output.

Each operator documents how it handles ties and duplicate rows.
"""
