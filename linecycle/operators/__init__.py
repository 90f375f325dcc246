"""Domain-independent DataFrame transformations that tolerate key skew."""
