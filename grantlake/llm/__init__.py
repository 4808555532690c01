"""Operators that prepare text, tokens and embeddings as training data for language models."""
