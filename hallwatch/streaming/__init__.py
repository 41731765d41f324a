"""Structured Streaming jobs. Each `start_*` function takes its topics and outputs and returns the running query."""
