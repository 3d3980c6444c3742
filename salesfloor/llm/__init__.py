"""Prepare text corpora for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- An empty input produces an empty result with the usual schema.
- Extra columns are ignored, whatever their names. Operators that return documents pass them through.
- ``doc_id`` should be unique and non-null, but a row with a null or duplicate id is still treated
  as a separate document.

Nothing else in the library depends on this package.
"""
