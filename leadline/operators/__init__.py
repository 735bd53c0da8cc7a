"""General-purpose DataFrame operators that stay parallel on skewed keys."""
