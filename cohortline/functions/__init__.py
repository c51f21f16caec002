"""Column expressions: every rule of the survey as a built-in Spark expression."""
