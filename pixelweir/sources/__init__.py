"""Readers and writers for tables, exports and saved models."""
