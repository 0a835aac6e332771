"""Column functions: quality rules, typed times, exact rounding, labels."""
