"""Batch jobs that read stored input, apply operators and write the output."""
