"""Domain-agnostic distributed algorithms that stay parallel under key skew."""
