"""Named jobs over the registry tables: each takes ``(spark, base)`` and returns a DataFrame."""
