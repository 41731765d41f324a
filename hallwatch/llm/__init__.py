"""Operators that turn a corpus of documents into training data for language models."""

from hallwatch.operators.workers import register_pickle_by_value

register_pickle_by_value(__name__)
