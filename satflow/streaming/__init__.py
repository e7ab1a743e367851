"""Continuous settlement while the ledger dumps arrive as append-only files."""
