"""Readers, parsers and writers for the raw inputs the jobs receive."""
