"""Column-level helpers: text parsing rules, level formatting and statistics."""
