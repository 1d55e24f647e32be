"""Operators for preparing language-model training data: filtering, de-duplication, search, scoring and mixing."""
