"""Operators for preparing text and chat data for language-model training."""
