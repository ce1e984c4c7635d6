"""Reusable DataFrame operators: ranking, joins, graphs, sessions, sketches."""
