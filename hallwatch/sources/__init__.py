"""Data sources: site tables, message topics, replays of captured topics and rule files."""
