"""Operators that turn web pages, documents and embeddings into training data.

Document tables require `doc_id` and `text` columns, plus an owner column for secret scanning.
Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- texts are never truncated, regardless of length;
- `doc_id` may be null or duplicated, and every input row gets its own result;
- other columns are ignored or passed through, regardless of their names and values;
- empty input produces an empty result with the usual schema.
"""
