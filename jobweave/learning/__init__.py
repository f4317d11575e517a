"""Models that impute missing source data and learn from application history."""
