"""Data quality checks for the ledger copy, and audits of program payouts against their rules."""
