"""Column functions: string cleaning, JSON value coercion and filter hashing."""
