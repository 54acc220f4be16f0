"""Operators that prepare documents and embeddings as training data."""
