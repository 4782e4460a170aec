"""Operators that turn a large text corpus into training data, each a function from DataFrame to DataFrame."""
