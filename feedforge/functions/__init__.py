"""Column -> Column cleaning functions. All are built-in Spark expressions."""
