"""Operators that turn a raw text corpus into training data for language models.

A document table has `doc_id` (bigint) and `text` columns. Unless an operator says otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, even for duplicate rows and duplicate or null ids;
- empty input produces an empty result with the usual schema;
- other columns never affect the result. Pass-through columns are left unchanged, except that an
  output column overwrites an input column of the same name.
"""
