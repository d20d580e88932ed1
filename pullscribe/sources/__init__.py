"""Readers and writers for input tables, the comments table, upsert tables and scratch space."""
