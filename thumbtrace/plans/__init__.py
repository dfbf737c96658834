"""Batch jobs that take table locations and settings, apply the operators and write the results."""
