"""Text preprocessing for LLM training: filtering, deduplication, decontamination, archiving and packing.

Operators take documents with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row produces a result, including duplicate rows and rows with a null ID;
- other columns are never read, so their names cannot collide; filters pass them through unchanged;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
