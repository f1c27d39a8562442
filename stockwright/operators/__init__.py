"""Read-only analytics. Each job takes `(spark, source)` and returns a DataFrame."""
