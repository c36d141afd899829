"""Readers for the input tables, the instruction API and raw files in the legacy layout."""
