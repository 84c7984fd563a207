"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions. A *word* is a run of characters other than space and U+0009
to U+000D. Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD. IDs may be null or
duplicated: each row is a separate document. Operators that add columns overwrite existing columns
of the same name and leave the rest unchanged. Empty input produces empty output.
"""
