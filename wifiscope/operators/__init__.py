"""Batch operators: pure ``DataFrame -> DataFrame`` transformations."""
