"""Shared DataFrame operators. Each returns exact results and stays parallel under heavy key skew."""
