"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null ``doc_id`` is treated like any other id, and duplicate rows each produce a result;
- empty input produces an empty result with the usual schema;
- other columns pass through whatever their name, but are overwritten if it collides with an output column.
"""
