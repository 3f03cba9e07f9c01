"""Ingest the ledger and address files, and prepare tables for downstream jobs."""
