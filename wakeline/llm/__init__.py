"""Operators for building language-model training data from document and conversation tables."""
