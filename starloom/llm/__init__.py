"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Text is never truncated. Null text is treated as an empty string.
- Annotating operators return one row per input row, preserving duplicates. Empty input produces empty output.
- Other columns never affect the logic. When passed through, they are overwritten by output columns of the same name.
- Intermediate results are materialized under ``spark.checkpoint.dir``, so they survive executor loss.
"""
