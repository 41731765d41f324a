"""Temperature and humidity alerting for building sensors, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
