"""Column expressions for legacy dates, codes and identifiers, using Spark's built-in functions."""
