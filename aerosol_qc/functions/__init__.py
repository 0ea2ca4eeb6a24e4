"""Column expressions for timezone-naive timestamps, missing values, chemistry and quality rules."""
