"""Preparing text for language-model training: filters, near-duplicate removal, scoring, formatting.

Each module holds one operator: a function from DataFrame to DataFrame with its own parameters,
and one job that applies it to a delivered table and returns a row per input row. Nothing else in
the library depends on this subpackage.
"""
