"""Continuous versions of the staging jobs and incremental merges into gold tables."""
