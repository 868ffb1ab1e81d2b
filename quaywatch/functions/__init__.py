"""Column expressions for exact arithmetic, timestamps, congestion levels and identifiers."""
