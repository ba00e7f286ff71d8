"""Column expressions and math helpers. Nothing in this package triggers a Spark job."""
