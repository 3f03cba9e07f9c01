"""Find the most frequent addresses using frequent-items sketches instead of exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.frequent import find_frequent_items
from chaintally.sources.ledger import Ledger


def find_frequent_addresses(ledger: Ledger, min_support: float = 0.002) -> DataFrame:
    """Return the addresses with at least ``min_support`` of all outputs, and none below half that.

    The error in each count is less than ``min_support / 4`` times the total number of outputs.
    """
    frequent_addresses = find_frequent_items(
        ledger.outputs, F.col("address"), min_support
    )
    return frequent_addresses.toDF("address", "outputs", "total_outputs")
