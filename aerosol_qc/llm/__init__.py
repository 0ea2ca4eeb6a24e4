"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Unless its docstring says otherwise, a document operator follows these conventions:

- It reads only `doc_id` and `text`, so other columns may have any names.
- Null text is treated as an empty string, and text is never truncated.
- Invalid UTF-8 bytes, such as those of a page truncated mid-character, are replaced with U+FFFD.
- Every input row produces output, so an empty input gives an empty result and duplicate rows give duplicate results.
- Rows with the same id and text count as one document. Where order matters, null ids sort last, and different
  texts with the same id are ordered by their hash.
"""
