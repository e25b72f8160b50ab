"""Reusable DataFrame operators: cleansing, lookups, joins and data-quality checks."""
