"""Column expressions for the fixed-width observation line layout."""
