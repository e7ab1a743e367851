"""Readers of the raw ledger dumps, validating loaders, and sinks."""
