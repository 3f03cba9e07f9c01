from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chaintally.functions import amounts, times
from chaintally.functions.text import WHITE_SPACE, trim_to_null
from tests.ledgers import MAX_AMOUNT


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == {c for c in map(chr, range(0x10000)) if c.isspace()} - separators
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(WHITE_SPACE + "aà\N{ZERO WIDTH NO-BREAK SPACE}", max_size=6),
        min_size=20,
    )
)
def test_trim_to_null_strips_only_leading_and_trailing_whitespace(spark, texts):
    expected = tuple(text.strip() or None for text in texts)
    assert evaluate(spark, *(trim_to_null(F.lit(text)) for text in texts)) == expected


def test_amount_conversion_preserves_precision(spark):
    units = F.lit(Decimal(MAX_AMOUNT)).cast(amounts.BASE_UNITS_TYPE)
    tokens = [
        amounts.to_whole_tokens(units, F.lit(decimals).cast("int"))
        for decimals in (0, 4, None)
    ]
    assert evaluate(spark, amounts.to_whole_coins(-units), *tokens) == (
        Decimal("-18446744073709.551615"),
        Decimal("18446744073709551615"),
        Decimal("1844674407370955.1615"),
        Decimal("18446744073709.551615"),
    )


def test_safe_divide_does_not_round_to_six_decimal_places(spark):
    one, trillion, zero = (
        F.lit(n).cast(amounts.BASE_UNITS_TYPE) for n in (1, 10**12, 0)
    )
    assert evaluate(
        spark, amounts.safe_divide(one, trillion), amounts.safe_divide(one, zero)
    ) == (1e-12, None)


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    df = spark.range(1).select(
        times.timestamp_literal(datetime(2024, 3, 10, 2, 30, 59, 999)).alias("t")
    )
    periods = times.enclosing_periods(times.month_index("t"))
    labels = df.select(
        times.format_date("t"), times.format_hour_minute("t"), periods
    ).first()
    assert tuple(labels) == ("2024-03-10", "02:30", ["2024-03", "2024", "all"])


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    aware_dt = datetime.fromisoformat("2024-01-01 01:00+02:00")
    assert (
        evaluate(
            spark,
            times.timestamp_literal(aware_dt),
            times.timestamp_literal(aware_dt.astimezone(timezone.utc)),
        )
        == (datetime(2023, 12, 31, 23),) * 2
    )
