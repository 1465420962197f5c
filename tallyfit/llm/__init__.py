"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Unless an operator documents otherwise:

- A word is a sequence of characters other than ASCII whitespace (space and U+0009 to U+000D).
- Null text is treated as empty, and texts are never truncated, regardless of length.
- Duplicate input rows produce duplicate output rows, and empty input produces empty output.
- An output column overwrites an input column of the same name. Other column names never affect the result.
"""
