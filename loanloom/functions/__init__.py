"""Column expressions. All use only built-in Spark functions and are safe on streaming DataFrames."""
