"""Operators that turn a corpus of documents and vectors into training data."""
