"""Readers: stored tables, text and JSON lines, messages, documents and files."""
