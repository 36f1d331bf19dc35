"""Domain-independent DataFrame operators used to build the jobs."""
