"""Small helpers that run inside tasks, on one bounded block of rows at a time."""
