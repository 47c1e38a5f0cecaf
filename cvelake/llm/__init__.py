"""Prepare a text corpus for language model training: filtering, deduplication, tokenization and archiving.

Every operator reads only its documented columns, usually `doc_id` and `text`, and ignores all others
regardless of their names. Null text is treated as empty, and empty input produces an empty result.
Text is never truncated: a task holds at least one full document, so it needs memory for several times the longest one.
"""
