"""DataFrame transformations that define each layer. Nothing in this package writes a table."""
