"""Readers and writers for the landing area, the raw layer and published tables."""
