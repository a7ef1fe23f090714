"""Operators that prepare text, page and embedding tables for training language models."""
