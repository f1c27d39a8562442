"""Ingest SQL dumps of branch databases: one file per table, one INSERT statement per line.

Statements are parsed as data and never executed. Ids are scoped to their own dump.
"""
