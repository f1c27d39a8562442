"""Operators that prepare a text corpus for training language models.

Each module defines one operator with a general-purpose interface, followed by a `(spark, folder)` query
that applies it to a folder of Parquet tables. No code outside this package depends on it.
"""
