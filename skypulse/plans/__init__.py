"""Whole jobs by name; each takes a session and the folder holding the tables."""
