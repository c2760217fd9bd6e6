"""Batch jobs that orchestrate reads, transformations and writes."""
