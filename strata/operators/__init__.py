"""Reusable DataFrame operators: dedup, quarantine split, joins, checks and upserts."""
