"""Reusable DataFrame operators: calendar generation, filters and projections, versions, joins."""
