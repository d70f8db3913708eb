"""Readers and writers for tables, headed CSV extracts and raw feed lines."""
