"""Price and company analytics computed from raw quotes."""
