"""Data mining jobs that discover undeclared structure in the source: keys, usage patterns and lifecycles."""
