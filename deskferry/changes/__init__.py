"""Change data capture (CDC) for job changes made after the snapshot."""
