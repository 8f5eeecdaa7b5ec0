"""Column expressions for nodes, catalog fields and dump lines. None of them requires a Python worker."""
