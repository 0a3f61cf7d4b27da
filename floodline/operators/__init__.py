"""Reusable table operators: spatial joins, connected components, result comparison."""
