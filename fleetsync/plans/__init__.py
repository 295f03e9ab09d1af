"""Jobs: each public ``(spark, base)`` function reads the tables under ``base`` and returns a DataFrame."""
