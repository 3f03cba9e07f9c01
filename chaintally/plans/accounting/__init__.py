"""Wallet flows, balances, statements, holdings and fees."""
