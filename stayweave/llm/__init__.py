"""Operators that turn crawled text into a training corpus for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Each input row produces one output row, so duplicates are preserved and empty input gives empty output.
- Rows with the same id but different text are separate documents.
- Null text is treated as empty, and long texts are never truncated.
- Extra columns are never read. Output columns overwrite existing columns of the same name.
"""
