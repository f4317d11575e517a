"""Domain-agnostic DataFrame operators that stay parallel on skewed keys."""
