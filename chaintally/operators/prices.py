"""As-of joins to the quote feed.

A price is the symbol's latest positive quote at or before a timestamp. Ties on quote time are
broken by latest arrival, then by highest price. Quotes and events are unioned into one sorted
timeline and the latest quote is forward-filled, so each event matches at most one quote and a
high-volume symbol is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.operators.running import with_running_aggregates
from chaintally.sources.ledger import Ledger

COIN_SYMBOL = "COIN"


def _prepare_quotes(ticks: DataFrame, once_received: bool = False) -> DataFrame:
    """Return positive quotes, deduplicated since range partitioning cannot split identical rows."""
    valid_ticks = ticks.filter("usd > 0").distinct()
    effective_time = (
        "greatest(quote_time, received_at)" if once_received else "quote_time"
    )
    return valid_ticks.selectExpr(
        "symbol",
        f"{effective_time} AS tx_time",
        "struct(quote_time, received_at, usd) AS quote",
    )


def _forward_fill_quotes(
    events: DataFrame, quotes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the running maximum of each quote value column as of each event's ``tx_time``."""
    fill_columns = {
        name: F.col(name) for name in quotes.columns if name not in (*keys, "tx_time")
    }
    timeline = events.withColumn("is_moment", F.lit(True)).unionByName(
        quotes.withColumn("is_moment", F.lit(False)), allowMissingColumns=True
    )
    priced_df = with_running_aggregates(
        timeline, keys, ["tx_time", "is_moment"], maxima=fill_columns
    )
    return priced_df.filter("is_moment").drop("is_moment")


def with_quote(df: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``usd`` and ``quote_time`` for each row's ``symbol`` at its ``tx_time``, null if none."""
    priced_df = _forward_fill_quotes(df, _prepare_quotes(ticks), ["symbol"])
    return priced_df.select(*df.columns, "quote.usd", "quote.quote_time")


def with_coin_price(
    df: DataFrame, ticks: DataFrame, price_column: str, *, once_received: bool = False
) -> DataFrame:
    """Add the coin price as of each row's ``tx_time`` as ``price_column``, null if none.

    ``df`` should be materialized. With ``once_received``, a quote takes effect only once it has
    arrived, which gives the price known at that time.
    """
    quotes = _prepare_quotes(
        ticks.filter(F.col("symbol") == COIN_SYMBOL), once_received
    ).drop("symbol")
    priced_df = _forward_fill_quotes(df.select("tx_time").distinct(), quotes, [])
    return df.join(
        priced_df.selectExpr("tx_time", f"quote.usd AS {price_column}"), "tx_time"
    )


def get_block_prices(
    ledger: Ledger, ticks: DataFrame, symbols: Mapping[str, Column]
) -> DataFrame:
    """Return ``block_id`` and one price column per entry of ``symbols``, as of the block's time.

    There are far fewer blocks than rows to price, and those rows then need only an equi-join.
    """
    symbol_filters = {
        name: F.col("symbol") == symbol for name, symbol in symbols.items()
    }
    quotes = _prepare_quotes(ticks).select(
        "tx_time",
        *(
            F.when(condition, F.col("quote")).alias(name)
            for name, condition in symbol_filters.items()
        ),
    )
    priced_df = _forward_fill_quotes(
        ledger.blocks, quotes.dropna(how="all", subset=list(symbols)), []
    )
    return priced_df.selectExpr(
        "block_id", *(f"{name}.usd AS {name}" for name in symbols)
    )


def get_coin_prices(ledger: Ledger, ticks: DataFrame) -> DataFrame:
    """Return the coin price for each block as ``block_id, coin_usd``."""
    return get_block_prices(ledger, ticks, {"coin_usd": F.lit(COIN_SYMBOL)})


def get_closing_prices(ledger: Ledger, ticks: DataFrame) -> DataFrame:
    """Return ``symbol, usd`` as of the latest block."""
    quotes = _prepare_quotes(ticks).filter(
        F.col("tx_time") <= ledger.blocks.agg(F.max("tx_time")).scalar()
    )
    return quotes.groupBy("symbol").agg(F.expr("max(quote).usd AS usd"))
