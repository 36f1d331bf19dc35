"""Models that impute missing values that would cause the migration to drop a job or date it incorrectly."""
