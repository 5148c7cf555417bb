"""Batch jobs that write to the lake: extraction, refinement and maintenance."""
