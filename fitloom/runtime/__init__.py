"""Spark runtime utilities used by all operators: shared storage, size checks, Arrow batches and ML stages."""
