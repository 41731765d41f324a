"""Batch jobs: DataFrame transformations, each paired with a job that runs it on a data directory."""
