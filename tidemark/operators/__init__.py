"""General relational operators built from Spark's own expressions."""
