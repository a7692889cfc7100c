"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as an empty string, and long text is never truncated;
- every input row produces a result, including duplicate rows and rows with null ids;
- other columns are ignored, so their names cannot collide with output columns;
- empty input produces empty output.
"""
