"""Column expressions for time bounds, monetary arithmetic, data masking and SQL statement text."""
