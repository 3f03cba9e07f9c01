"""Integer surrogate keys for addresses, so jobs shuffle 8 bytes per address instead of 100."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.operators.joins import lookup
from chaintally.sources.scratch import materialize_with_metric, written


def _code(attempt: int) -> Column:
    """Hash ``address`` with xxhash64. Retries add salted SHA-256 to defeat crafted collisions."""
    return F.xxhash64(
        F.expr(f"sha2('{attempt}:' || address, 256)") if attempt else "address"
    )


@dataclass(frozen=True)
class AddressIndex:
    """An index of ``size`` distinct addresses, including null if present.

    ``entries`` has the columns ``address, node, code``. ``code`` is a hash that is unique within
    the index, so rows can be encoded without a join. An address outside the index may collide and
    must be looked up in ``entries`` instead. ``node`` ids increase from 0 in address order, so they
    preserve the sort order.
    """

    entries: DataFrame
    size: int
    code: Column

    @classmethod
    def of(cls, rows: DataFrame) -> AddressIndex:
        """Index the distinct addresses in ``rows``, rehashing until there are no collisions."""
        addresses = rows.select("address").distinct().orderBy("address")
        with_node_ids = addresses.withColumn("node", F.monotonically_increasing_id())
        nodes, size = materialize_with_metric(written, with_node_ids, "count(*)")
        for code in map(_code, count()):
            entries = nodes.withColumn("code", code)
            if entries.groupBy("code").count().filter("count > 1").isEmpty():
                return cls(entries, size, code)

    def coded(self, rows: DataFrame) -> DataFrame:
        """Replace ``address`` with ``code``. Every address must be in the index."""
        return rows.withColumn("code", self.code).drop("address")

    def numbered(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Like :meth:`coded`, but replace ``address`` with ``node`` and drop null addresses."""
        encoded = self.coded(rows.filter("address IS NOT NULL"))
        nodes = self.entries.drop("address")
        return lookup(encoded, nodes, "code", spread_by=spread_by).drop("code")


def with_address(
    rows: DataFrame, column: str, nodes: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the node ids in ``column`` with their addresses from ``nodes``."""
    address_lookup = nodes.selectExpr(f"node AS {column}", "address AS _address")
    joined = lookup(rows, address_lookup, column, "left", spread_by=spread_by)
    return joined.withColumn(column, F.col("_address")).select(*rows.columns)
