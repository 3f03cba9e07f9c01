"""Read ledger tables directly from the chain index database over JDBC.

Every Spark setting ``spark.chaintally.jdbc.<option>`` is forwarded as a JDBC option, so the
``url``, ``user`` and ``password`` stay in the cluster configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chaintally.errors import InputError
from chaintally.sources.schemas import LEDGER_TABLES

SETTING_PREFIX = "spark.chaintally.jdbc."

_DEFAULT_OPTIONS = {
    "numPartitions": "32",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}

# Tables that have a different name in the source database.
_SOURCE_TABLE_NAMES = {"chain_block": "block"}


def get_connection_options(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC options from the session configuration, merged over the defaults."""
    overrides = {
        key.removeprefix(SETTING_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTING_PREFIX)
    }
    if "url" not in overrides:
        raise InputError(f"set {SETTING_PREFIX}url to read the ledger from a database")
    return {**_DEFAULT_OPTIONS, **overrides}


def read_database_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a ledger table using parallel range scans over its first column."""
    options = get_connection_options(spark)
    source_table = _SOURCE_TABLE_NAMES.get(table, table)
    partition_col = StructType.fromDDL(LEDGER_TABLES[table]).names[0]
    bounds_query = f"SELECT min({partition_col}) AS low, max({partition_col}) AS high FROM {source_table}"
    low, high = spark.read.load(format="jdbc", query=bounds_query, **options).first()
    if low is not None:
        options |= {
            "partitionColumn": partition_col,
            "lowerBound": str(low),
            "upperBound": str(high),
        }
    return spark.read.load(format="jdbc", dbtable=source_table, **options)
