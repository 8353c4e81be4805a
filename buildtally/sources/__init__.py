"""Readers and parsers for the input tables."""
