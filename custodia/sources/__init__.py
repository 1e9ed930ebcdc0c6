"""Declared input schemas, table loading and feed ingestion."""
