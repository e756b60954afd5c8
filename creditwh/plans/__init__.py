"""Composed jobs: layers, the checked load, the full build and runnable entry points."""
