"""Domain-agnostic distributed operators that tolerate data skew."""
