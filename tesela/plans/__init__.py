"""Batch jobs over text corpora and trip records."""
