"""Readers for the ledger and tracker files, and writers for results."""
