"""Test data builders and pure-Python reference implementations of the jobs."""
