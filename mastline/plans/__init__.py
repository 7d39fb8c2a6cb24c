"""Batch jobs that read and validate their input, apply operators, and write the results."""
