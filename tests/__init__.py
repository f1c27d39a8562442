"""Test suite for stockwright."""
