"""Operators that prepare text, web pages, vectors and conversations for model training."""
