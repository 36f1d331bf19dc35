"""The migration pipeline: its stages, their dependencies, and the jobs that run them."""
