"""Batch jobs. Each reads stored input, applies operators and models, and writes its results."""
