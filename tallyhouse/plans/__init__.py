"""Marts and reports built from the cleansed feeds and the warehouse tables."""
