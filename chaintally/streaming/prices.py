"""Daily prices from the raw quote feed. For ``folder`` and ``every``, see :func:`.feeds.run_stream`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.increments import ColumnBounds
from chaintally.sources.schemas import PRICE_TICKS
from chaintally.sources.tables import AppendTable, KeyedTable
from chaintally.streaming.feeds import run_stream

_DAILY_PRICES_SCHEMA = (
    "symbol string, day date, open_usd decimal(18,8), high_usd decimal(18,8), "
    "low_usd decimal(18,8), close_usd decimal(18,8), quotes bigint"
)
_DAILY_KEY_COLUMNS = ["symbol", "day"]


def daily_prices(ticks: DataFrame) -> DataFrame:
    """Aggregate valid ticks into open, high, low and close prices per symbol and ``day``.

    Ticks are deduplicated per quote time: keep the latest received, breaking ties by highest price.
    """
    quotes = ticks.groupBy(*_DAILY_KEY_COLUMNS, "quote_time").agg(
        F.expr("max(struct(received_at, usd)).usd AS usd")
    )
    return quotes.groupBy(*_DAILY_KEY_COLUMNS).agg(
        F.expr("min_by(usd, quote_time) AS open_usd"),
        F.expr("max(usd) AS high_usd"),
        F.expr("min(usd) AS low_usd"),
        F.expr("max_by(usd, quote_time) AS close_usd"),
        F.expr("count(*) AS quotes"),
    )


def follow_prices(ticks: DataFrame, folder: str, every: str | None = None) -> DataFrame:
    """Upsert daily prices from a tick stream; ticks without a positive price go to ``rejected``.

    A correction can invalidate a day's high or low, so each day affected by a micro-batch is
    recomputed from all of its ticks.
    """
    spark = ticks.sparkSession
    rejected = AppendTable(spark, f"{folder}/rejected", PRICE_TICKS)
    accepted = AppendTable(spark, f"{folder}/accepted", f"{PRICE_TICKS}, day date")
    daily_table = KeyedTable(
        spark, f"{folder}/daily_prices", _DAILY_PRICES_SCHEMA, _DAILY_KEY_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        rejected.write(batch_df.filter("usd IS NULL OR usd <= 0"), label)
        valid_ticks = batch_df.filter("usd > 0").selectExpr(
            "*", "date(quote_time) AS day"
        )
        new_ticks = accepted.write(valid_ticks, label)
        ticks_in_range = accepted.read().filter(
            ColumnBounds.of(new_ticks, "day").covers("day")
        )
        affected_ticks = ticks_in_range.join(
            new_ticks.select(*_DAILY_KEY_COLUMNS).distinct(),
            _DAILY_KEY_COLUMNS,
            "left_semi",
        )
        daily_table.upsert(daily_prices(affected_ticks), label)

    run_stream(ticks, folder, process_batch, every)
    return daily_table.read()
