"""Streaming jobs: the transaction ledger, the completed-task list and account quantities kept current."""

__all__ = []
