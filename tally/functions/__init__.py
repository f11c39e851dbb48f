"""Column expressions: field splitting, number policies and text rendering."""
