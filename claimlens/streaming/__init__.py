"""Structured Streaming loads of arriving release files."""
