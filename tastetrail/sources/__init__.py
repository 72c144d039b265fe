"""Readers and writers for the typed store, raw text files and published tables."""
