"""Column-level helpers: text keys, date caps and floors, blank tests, literals."""
