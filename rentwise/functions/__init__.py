"""Column expressions, error codes and SQL functions of the rental service."""
