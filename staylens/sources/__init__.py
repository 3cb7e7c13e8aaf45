"""Readers and writers for input and result tables."""
