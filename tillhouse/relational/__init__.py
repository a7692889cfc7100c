"""General-purpose DataFrame utilities that stay correct and balanced under key skew."""
