"""Exact conversion of base units to whole coins and tokens."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coins have six decimal places, which is also the maximum and the default for tokens.
COIN_DECIMALS = 6

BASE_UNITS_TYPE = "decimal(38,0)"
WHOLE_UNITS_TYPE = "decimal(38,6)"


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _scale_factor(decimals: int) -> Column:
    return F.lit(Decimal(1).scaleb(-decimals))


def to_whole_coins(base_units: Column | str) -> Column:
    """Convert base units to coins. Uses decimal multiplication, as division would lose precision."""
    return (_to_column(base_units) * _scale_factor(COIN_DECIMALS)).cast(
        WHOLE_UNITS_TYPE
    )


def to_whole_tokens(base_units: Column | str, decimals: Column | str) -> Column:
    """Convert base units to whole tokens. ``decimals`` ranges from 0 to 6; null defaults to 6."""
    scale_factors = F.array(
        *(_scale_factor(scale) for scale in range(COIN_DECIMALS + 1))
    )
    factor = F.get(scale_factors, F.coalesce(decimals, F.lit(COIN_DECIMALS)))
    return (_to_column(base_units) * factor).cast(WHOLE_UNITS_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero.

    Dividing two high-precision decimals directly would keep only six decimal places.
    """
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def label_by_sign(
    amount: Column | str, negative_label: Column, default_label: Column
) -> Column:
    """Return ``negative_label`` for a negative amount (a wallet outflow), else ``default_label``."""
    return F.when(_to_column(amount) < 0, negative_label).otherwise(default_label)
