"""Column expressions composed of Spark built-in functions. All are independent of the session time zone."""
