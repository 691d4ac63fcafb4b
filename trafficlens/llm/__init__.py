"""Operators that turn raw text into training data: extraction, filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage.
"""
