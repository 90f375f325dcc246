"""Binary classification with Spark ML. The ``label`` column holds the true class, 0 or 1."""
