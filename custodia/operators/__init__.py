"""Relational building blocks: pick-one-per-key, interval joins, joined updates, row numbers, graphs."""
