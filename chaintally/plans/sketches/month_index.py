"""A data-skipping index for history scans, recording the months in which each address was paid.

Each month has a blocked Bloom filter: an address hashes to one 64-bit word and sets a few of its
bits. Words are stored as table rows, so Spark builds the filter with an aggregation and probes it
with a join, and no task needs to hold a whole month's filter in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.functions.times import format_month
from chaintally.operators.months import with_month
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint
from chaintally.sources.tables import save_table
from chaintally.sources.versions import VersionedFolder

# Under three bytes per address per month, with a false positive rate of about 1 in 700.
ADDRESSES_PER_WORD = 3
BITS_PER_ADDRESS = 6

# Two independent address hashes: one selects the word, the other the bits within it.
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64('bits', address), {6 * n}) & 63))"
    for n in range(BITS_PER_ADDRESS)
)
_FINGERPRINT_EXPRS = ["xxhash64(address) AS slot", f"{_BIT_MASK_EXPR} AS pattern"]
_WORD_NO_EXPR = "pmod(slot, words) AS word_no"


@dataclass(frozen=True)
class MonthIndex:
    """Bloom filter tables: ``sizes(month_no, words)`` and ``words(month_no, word_no, bits)``."""

    sizes: DataFrame
    words: DataFrame

    @classmethod
    def build(cls, ledger: Ledger, folder: str) -> MonthIndex:
        """Index every address in the ledger, replacing any index in ``folder`` on commit."""
        spark = ledger.outputs.sparkSession
        fingerprints = ledger.outputs.selectExpr("tx_id", *_FINGERPRINT_EXPRS)
        monthly_fingerprints = with_month(fingerprints.join(ledger.tx_times, "tx_id"))
        entries = checkpoint(
            monthly_fingerprints.select("month_no", "slot", "pattern").distinct()
        )
        sizes = entries.groupBy("month_no").agg(
            F.expr(f"ceil(count(*) / {ADDRESSES_PER_WORD}) AS words")
        )
        with VersionedFolder(spark, folder).commit("index", full=True) as version:
            # Small enough to broadcast: one row per calendar month.
            sizes = F.broadcast(save_table(sizes, version.path, "sizes"))
            words = entries.join(sizes, "month_no").groupBy(
                "month_no", F.expr(_WORD_NO_EXPR)
            )
            save_table(
                words.agg(F.expr("bit_or(pattern) AS bits")), version.path, "words"
            )
        return cls.read(spark, folder)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> MonthIndex:
        """Load the latest committed index."""
        versions = VersionedFolder(spark, folder).current()
        if not versions:
            raise InputError(f"{folder} holds no finished index")
        path = versions[-1].path
        return cls(
            spark.read.parquet(f"{path}/sizes"), spark.read.parquet(f"{path}/words")
        )

    def months_of(self, wallets: DataFrame) -> DataFrame:
        """Return ``wallet, month`` for every month a wallet was paid, plus any false positives."""
        month_sizes = self.sizes.selectExpr(
            "collect_list(struct(month_no, words))"
        ).scalar()
        probes = (
            wallets.selectExpr("wallet AS address")
            .withColumn("calendar", month_sizes)
            .selectExpr("address", *_FINGERPRINT_EXPRS, "calendar")
            .selectExpr("address", "slot", "pattern", "inline(calendar)")
            .selectExpr("address AS wallet", "pattern", "month_no", _WORD_NO_EXPR)
        )
        hits = probes.join(self.words, ["month_no", "word_no"]).filter(
            "bits & pattern = pattern"
        )
        return hits.select("wallet", format_month("month_no").alias("month"))


def index_and_probe(inputs: Inputs, output: str) -> DataFrame:
    """Write the index to ``output`` and return the months to scan for each tracked wallet."""
    return MonthIndex.build(inputs.ledger, output).months_of(inputs.wallets)
