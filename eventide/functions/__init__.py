"""Column functions with the exact semantics event jobs rely on."""
