"""Named jobs and reports, each a function of ``(spark, root)`` returning a DataFrame."""
