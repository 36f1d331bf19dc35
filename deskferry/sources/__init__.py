"""Read tables with declared schemas and write them safely."""
