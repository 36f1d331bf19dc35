"""Entity resolution: matching accounts that belong to the same person and resolving that person's name."""
