"""DataFrame transformations. They do not read input directories or write output."""
