"""Readers and writers for the raw extracts and exported reports."""
