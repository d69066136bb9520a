"""Operators for preparing text and vector collections for language-model training."""
