"""Skew-resistant running aggregates.

``Window.partitionBy("wallet")`` would send all of an exchange's rows to a single task. Instead,
rows are range-partitioned into evenly sized slices, regardless of group. Each slice is aggregated
independently, and a group that spans slices is combined with its other slices' partial aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.sources.scratch import checkpoint, materialize_with_metric


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per ``keys``, sorted ascending by ``order_by``.

    Each entry of ``sums`` adds its running sum under its name and the group total as
    ``<name>_total``. Each entry of ``maxima`` adds the running maximum, ignoring nulls; for a
    struct that starts with the sort columns, that is the latest value. The current row is excluded
    unless ``inclusive`` is set. The result is range-partitioned by ``keys`` and ``order_by``.
    """
    sums, maxima = sums or {}, maxima or {}
    sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    sliced_df, num_slices = materialize_with_metric(
        checkpoint, sliced_df, "coalesce(max(_slice), 0) + 1"
    )
    sliced_df = sliced_df.withColumns(
        {**sums, **maxima, "_group": F.struct(*keys) if keys else F.lit(0)}
    )

    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        name: F.greatest(F.max(name).over(running_window), f"_earlier.{name}")
        for name in maxima
    }
    for name in sums:
        aggregates[name] = _null_safe_add(
            F.sum(name).over(running_window), f"_earlier.{name}"
        )
        aggregates[f"{name}_total"] = F.coalesce(
            f"_whole.{name}", F.sum(name).over(full_window)
        )

    # Only the first and the last group of a slice can span slices: at most two rows per slice.
    cross_slice_df = F.broadcast(
        _aggregate_across_slices(sliced_df, list(sums), list(maxima))
    )
    joined_df = sliced_df.join(
        cross_slice_df, ["_slice", "_group"], "left"
    ).repartitionById(num_slices, "_slice")
    return joined_df.withColumns(aggregates).select(
        *dict.fromkeys([*df.columns, *aggregates])
    )


def _null_safe_add(left: Column, right: str) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _aggregate_across_slices(
    sliced_df: DataFrame, sums: list[str], maxima: list[str]
) -> DataFrame:
    """Aggregate over the preceding slices and over all slices for groups that span several."""
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def aggregate_over(window) -> Column:
        return F.struct(
            *(expr.over(window).alias(name) for name, expr in aggregates.items())
        )

    return (
        sliced_df.groupBy("_slice", "_group")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumns(
            {
                "_earlier": aggregate_over(preceding_window),
                "_whole": aggregate_over(full_window),
                "_slices": F.count("*").over(full_window),
            }
        )
        .filter("_slices > 1")
        .select("_slice", "_group", "_earlier", "_whole")
    )
