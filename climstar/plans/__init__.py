"""Jobs and queries composed from the operators and functions."""
