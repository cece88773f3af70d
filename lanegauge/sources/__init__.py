"""Readers and writers for workbooks, extracts, index documents and stored tables."""
