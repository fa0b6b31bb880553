"""Operators that clean, filter, score and pack text for training language models."""
