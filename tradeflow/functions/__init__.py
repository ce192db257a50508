"""Column expressions for time, trade metrics, reproducible sums, JSON and text formatting."""
