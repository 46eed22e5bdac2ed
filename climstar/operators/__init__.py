"""Reusable DataFrame operators that the jobs are composed from."""
