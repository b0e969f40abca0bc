"""Operators that prepare training text: scoring, de-duplication, redaction, mixing, tokens, shards.

Each module holds one operator on DataFrames and a thin job of
``(spark, tables_dir)`` that applies it to its whole table and returns a
digest of the result. No other part of the library imports this package.
"""
