"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job processes all available input and returns its result table, or runs until stopped if given an
`interval`. No watermark is set by default, so late data is never dropped.
"""
