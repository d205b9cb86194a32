"""Reusable DataFrame operators that never process an unbounded group in a single task."""
