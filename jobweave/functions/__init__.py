"""Column expressions that normalize text, dates and pay across all sources."""
