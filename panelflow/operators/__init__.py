"""Reusable DataFrame -> DataFrame operators (versions, windows, statistics, joins)."""
