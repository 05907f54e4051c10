"""Reusable DataFrame transformations for the intake jobs."""
