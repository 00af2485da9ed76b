"""Readers for the raw layer and writers for published tables."""
