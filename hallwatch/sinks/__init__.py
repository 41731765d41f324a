"""Output sinks: append-only directories, tables with upserts and human-readable listings."""
