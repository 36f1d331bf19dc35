"""Jobs for project hierarchies of arbitrary depth, such as one from another tracker installation."""
