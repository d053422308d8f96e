"""Batch jobs that extract, load, merge and publish tables."""
