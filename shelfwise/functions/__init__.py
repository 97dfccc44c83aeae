"""Column expressions used across jobs; none of them calls Python."""
