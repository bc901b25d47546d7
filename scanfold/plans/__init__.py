"""Composed jobs: the whole processing plan and its stored outputs."""
