"""Operators for cleaning and formatting text corpora for language-model training."""
