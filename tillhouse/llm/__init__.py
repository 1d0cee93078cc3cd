"""Prepare a text corpus for language model training: filtering, deduplication, mixing, sharding and packing.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless its docstring says otherwise:

- It returns each input row once, with its results as additional columns. These replace input columns of the same
  name; all other columns pass through, regardless of their names. Empty input produces empty output.
- Null text is treated as empty, and text is never truncated.
- Documents are ordered by ascending `doc_id`, nulls last. Rows with the same id but different text are separate
  documents, ordered by text hash. Rows with the same id and text are one document and get the same results.
"""
