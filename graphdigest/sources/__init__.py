"""Reading input tables, catalog files and dumps, and storing results."""
