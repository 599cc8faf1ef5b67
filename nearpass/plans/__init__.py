"""Composed jobs: the collision detector and the per-query entry points."""
