"""Column expressions composed of Spark built-in functions, all independent of the session time zone."""
