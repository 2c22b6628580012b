"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame with `doc_id` and `text` and returns it with result columns added.
Unless an operator documents otherwise:

- Each input row is one document and produces one output row; empty input produces empty output.
- Null text is treated as an empty string. Text is never truncated.
- Rows with a duplicate or null id are processed normally, so a repeated row is a duplicate document.
  Where order matters, documents are sorted by id, nulls last, with ties broken by a hash of the text.
- Other columns pass through, but any with the same name as a result column is overwritten.
- A word is a sequence of characters other than ASCII whitespace.

Nothing outside this package imports it.
"""
