"""Column-level helpers: labels, null-safe comparison and parsing expressions."""
