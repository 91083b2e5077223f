"""Batch jobs: each reads its inputs, applies transformations and commits the results."""
