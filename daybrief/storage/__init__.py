"""Storage for tables and intermediate job results."""
