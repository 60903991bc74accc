"""DataFrame transformations that define each table's contents. Nothing in this package writes to a store."""
