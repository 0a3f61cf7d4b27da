"""Preparing text corpora for language-model training: one module per operation."""
