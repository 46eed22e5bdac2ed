"""Readers and writers: raw tables, source files, the warehouse store."""
