"""Column-level helpers: site-local time, rule constants and rule expressions."""
