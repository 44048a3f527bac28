"""Readers for the message log, capture files and lookup tables."""
