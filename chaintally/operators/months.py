"""Monthly time series. Each has at most one row per month, so window partitions stay small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.times import month_index
from chaintally.sources.ledger import Ledger


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month_no``, the sequential month index of ``tx_time``."""
    return df.withColumn("month_no", month_index("tx_time"))


def last_ledger_month(ledger: Ledger) -> Column:
    """Return the ``month_no`` of the latest block as a scalar subquery."""
    return ledger.blocks.agg(month_index(F.max("tx_time"))).scalar()


def fill_missing_months(
    series: DataFrame,
    keys: Sequence[str],
    null_columns: Sequence[str],
    through: Column | None = None,
) -> DataFrame:
    """Fill the gaps in each key's series, extending it to the ``through`` month if given.

    Added months have nulls in ``null_columns``; the other columns are forward-filled.
    """
    next_month = F.lead("month_no").over(Window.partitionBy(*keys).orderBy("month_no"))
    end_month = F.coalesce(next_month - 1, "month_no" if through is None else through)
    filled_df = series.withColumn("_end", end_month).selectExpr(
        "* EXCEPT (month_no, _end)",
        "posexplode(sequence(month_no, _end)) AS (_offset, month_no)",
    )
    null_exprs = {
        name: F.expr(f"if(_offset = 0, {name}, NULL)") for name in null_columns
    }
    return filled_df.withColumns(null_exprs).drop("_offset")
