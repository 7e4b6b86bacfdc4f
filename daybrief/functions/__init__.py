"""Column expressions for timestamp arithmetic, base measures and text formatting."""
