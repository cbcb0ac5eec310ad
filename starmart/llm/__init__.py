"""Operators that turn a document corpus into training data: tokens, privacy, duplicates, quality, mixing."""
