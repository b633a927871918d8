"""Operators that prepare text, vectors and archives as training data for language models."""
