"""Report saved history status and pending refresh changes for the CLI."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chaintally.plans.history.refresh import refresh_preview, refresh_summary
from chaintally.plans.history.saved import get_latest_saved_lines
from chaintally.sources.inputs import Inputs


def summarise_refresh(inputs: Inputs) -> DataFrame:
    """Return each wallet's watermark and the number of rows and txs a refresh would add."""
    return refresh_summary(inputs.ledger, inputs.required_wallets, inputs.marks)


def preview_refresh(inputs: Inputs) -> DataFrame:
    """Return the five latest rows a refresh would add per wallet, and the number of rows omitted."""
    return refresh_preview(inputs.ledger, inputs.required_wallets, inputs.marks)


def latest_saved(inputs: Inputs) -> DataFrame:
    """Return the line with the highest block id in each saved history."""
    return get_latest_saved_lines(inputs.history)
