"""Text corpus preparation for language model training: filtering, deduplication, scanning, tokenization and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented otherwise,
null text is treated as empty, other columns are never read regardless of their names, and empty input produces an
empty result with the usual schema. Text offsets are zero-based code point positions, with an exclusive end.

Nothing else in the library depends on this package.
"""
