"""Operators that prepare text, vectors and crawls for training language models."""
