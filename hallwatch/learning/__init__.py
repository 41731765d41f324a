"""Machine learning jobs trained on the archive: normal ranges, sensor offsets, zones, forecasts and fault scores."""
