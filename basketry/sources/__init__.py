"""Declared tables, readers, dump loading, generators and storage helpers."""
