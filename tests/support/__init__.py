"""Test helpers, synthetic tables and brute-force reference implementations of the operators."""
