"""General-purpose DataFrame algorithms not built into Spark, such as spatial joins and exact quantiles."""
