"""Readers of the raw inputs with fixed schemas."""
