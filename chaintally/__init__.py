"""Wallet histories, reward reports and ledger analytics for UTxO chains, on Spark."""

from chaintally.session import build_session
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger

__all__ = ["Inputs", "Ledger", "build_session"]
