"""Distributed building blocks that keep ordered and skewed workloads parallel."""
