"""Readers and writers for declared tables, batch files, PNG folders and commit-based tables."""
