"""Small ledgers for tests. All addresses, hashes and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from chaintally.sources.schemas import TABLES

HEADER = "tx_hash,block_id,timestamp"
BADGE_POLICY = b"\x09" * 28
MAX_AMOUNT = 2**64 - 1
LONG_CHAIN_TXS = 100_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,0)": pa.decimal128(20, 0),
    "decimal(18,8)": pa.decimal128(18, 8),
}


def write_rows(path: Path, schema: str, rows: list[tuple]) -> None:
    """Write tuples to a single Parquet file with the given DDL schema."""
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(", "))
    ]
    columns = [
        pa.array([row[i] for row in rows], dtype) for i, (_, dtype) in enumerate(fields)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=pa.schema(fields)), path)


def txid(tx_id: int) -> str:
    """Return the hash of a test tx. Hashes sort in the same order as their ids."""
    return f"{tx_id:016x}" + "ab" * 24


class LedgerBuilder:
    """Collects the rows of all tables, as tuples in ``rows``."""

    def __init__(self):
        self.rows: dict[str, list[tuple]] = {table: [] for table in TABLES}

    def block(self, block_id: int, time: datetime | str) -> LedgerBuilder:
        self.rows["chain_block"].append((block_id, datetime.fromisoformat(str(time))))
        return self

    def tx(
        self, tx_id: int, block_id: int, spends=(), outputs=(), fee: int = 0
    ) -> LedgerBuilder:
        """Add a tx. ``spends`` are ``(tx id, index)``; ``outputs`` are ``(address, value[, tokens])``."""
        self.rows["tx"].append((tx_id, bytes.fromhex(txid(tx_id)), block_id, fee))
        self.rows["tx_in"] += [(tx_id, *outpoint) for outpoint in spends]
        for index, (address, value, *tokens) in enumerate(outputs):
            output_id = 10_000 * tx_id + index
            self.rows["tx_out"].append((output_id, tx_id, index, address, value))
            for token_entry in dict(*tokens).items():
                self.rows["ma_tx_out"].append((output_id, *token_entry))
        return self

    def wallets(self, *contents: str | None) -> LedgerBuilder:
        self.rows["wallet_files"] += enumerate(
            contents, len(self.rows["wallet_files"]) + 1
        )
        return self

    def watch(self, program: str, role: str, *lines: str | None) -> LedgerBuilder:
        self.rows["watchlist_lines"] += [(program, role, line) for line in lines]
        return self

    def rule(
        self,
        program: str,
        role: str,
        measure: str,
        *,
        priority=1,
        positive_only=False,
        labels=(None, None),
        asset=None,
        decimals=None,
        symbol=None,
        policy=None,
    ) -> LedgerBuilder:
        rule_fields = (
            priority,
            measure,
            positive_only,
            *labels,
            asset,
            decimals,
            symbol,
            policy,
        )
        self.rows["program_rules"].append((program, role, *rule_fields))
        return self

    def history(self, wallet: str, *lines: str | None) -> LedgerBuilder:
        self.rows["history_lines"] += [
            (wallet, *numbered_line) for numbered_line in enumerate(lines, 1)
        ]
        return self

    def quote(self, symbol: str, time, usd: str | None, received=None) -> LedgerBuilder:
        quote_time, received_at = (
            datetime.fromisoformat(str(t)) for t in (time, received or time)
        )
        self.rows["price_ticks"].append(
            (symbol, quote_time, usd and Decimal(usd), received_at)
        )
        return self

    def write(self, folder: Path) -> str:
        for table, rows in self.rows.items():
            write_rows(folder / f"{table}.parquet", TABLES[table], rows)
        return str(folder)


def build_example_ledger() -> LedgerBuilder:
    """Build a ledger of eleven txs for wallet ``w``, one for each case where the measures differ."""
    builder = LedgerBuilder().wallets("w\n")
    builder.block(1, "2024-01-10 08:00").block(2, "2024-01-15 13:37:59").block(
        3, "2024-02-01"
    )
    builder.block(4, "2024-02-15 23:59:59").block(5, "2024-03-01 12:00").block(
        6, "2024-03-10 02:30"
    )
    builder.watch("coin_airdrop", "coin", "airdrop").watch(
        "token_airdrop", "coin", "tokendrop"
    )
    builder.watch("staking", "token", "stake_token").watch(
        "staking", "coin", "stake_a", "stake_b"
    )
    builder.rule("coin_airdrop", "coin", "net_coin", positive_only=True)
    builder.rule(
        "staking", "token", "largest_token", labels=("Token", "Token"), asset=1
    )
    builder.rule("staking", "coin", "net_coin", priority=2, labels=("Vote", "Coin"))
    builder.rule(
        "token_airdrop", "coin", "coin_and_tokens", labels=("Vote", "Drop"), asset=2
    )
    builder.rows["multi_asset"] = [
        (n, bytes([n]) * 28, b"T%d" % n) for n in range(1, 5)
    ]
    builder.rows["ma_tx_mint"] = [
        (1, 2, 1, 1),
        (2, 3, 1, 1),
        (3, 1, 1, 1),
        (5, 4, 1, 1),
    ]

    unit = 1_000_000
    stake_a = ("stake_a", unit)
    stake_b = ("stake_b", unit)
    stake_token = ("stake_token", unit)
    token_drop = ("tokendrop", unit)
    initial_outputs = [
        ("w", 10 * unit),
        ("w", 5 * unit),
        ("w", 3 * unit, {1: unit}),
        ("w", 4 * unit),
        ("w", 2 * unit),
    ]
    builder.tx(1, 1, [], [*initial_outputs, ("w", 6 * unit)])
    builder.tx(2, 2, [], [("w", 7 * unit), ("w", 500_001), ("airdrop", 90 * unit)])
    builder.tx(3, 2, [(1, 0)], [("airdrop", 2 * unit), ("w", 7_800_000)])
    builder.tx(4, 3, [(1, 1)], [("w", 8_250_000), stake_a, stake_b])
    builder.tx(5, 3, [(4, 0)], [("w", 8_050_000), stake_b])
    builder.tx(
        6,
        4,
        [(1, 2)],
        [("w", 2_800_000, {1: 13 * unit, 3: 50 * unit, 4: 99 * unit}), stake_token],
    )
    builder.tx(7, 4, [], [("w", 1_500_000), stake_a, stake_token])
    builder.tx(8, 5, [], [("w", 1_200_000, {2: 40 * unit, 3: 1}), token_drop])
    builder.tx(
        9, 5, [(1, 3)], [("w", 4 * unit), stake_a, ("airdrop", unit), token_drop]
    )
    builder.tx(10, 6, [(1, 4)], [("w", 1_800_000, {2: 5 * unit, 3: 2}), token_drop])
    return builder.tx(11, 6, [(1, 5)], [("stake_a", 5_800_000)])


_EDGE_CASE_WALLETS = [
    'a,"b"',
    "two\r\nlines",
    "W1",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
    "x" * 9000,
]
_WALLETS = ["exchange", *(f"w{n}" for n in range(8)), *_EDGE_CASE_WALLETS]
_UNTRACKED_ADDRESSES = [f"s{n}" for n in range(25)]
_TREASURIES = [
    "air1",
    "air2",
    "stake_token",
    "stake_coin",
    "drop",
    "shared",
    "trial",
    "unlisted",
]


def _add_dirty_tracker_files(builder: LedgerBuilder) -> None:
    padding = ["\N{NO-BREAK SPACE}", "\t", "\N{IDEOGRAPHIC SPACE}\r\n", ""]
    builder.wallets(
        *(padding[n % 4] + wallet + padding[n % 3] for n, wallet in enumerate(_WALLETS))
    )
    builder.wallets(
        None, "", " \n", "w1", "\N{ZERO WIDTH NO-BREAK SPACE}w2", "never paid", "air2"
    )
    builder.wallets("twin1", "twin2", "twin3", "once")
    builder.watch("coin_airdrop", "coin", "air1", " air1\r", None, "")
    builder.watch("dormant", "coin", "never paid")
    builder.watch("coin_airdrop", "token", "air2", "air1").watch(
        "trial", "coin", "trial", "TRIAL"
    )
    builder.watch("staking", "token", "stake_token").watch(
        "staking", "coin", "stake_coin", "shared"
    )
    builder.watch("staking", "other", "trial").watch("token_airdrop", "token", "drop")
    builder.watch("tié/d", "coin", "shared").watch("tié/d", "token", "shared", "drop")
    builder.rule("coin_airdrop", "coin", "net_coin", positive_only=True, symbol="OWN")
    builder.rule(
        "staking",
        "token",
        "largest_token",
        labels=("t", "t"),
        asset=1,
        decimals=0,
        symbol="A",
    )
    builder.rule(
        "staking", "coin", "net_coin", priority=2, labels=(" vote ", ""), asset=2
    )
    builder.rule(
        "token_airdrop", "coin", "coin_and_tokens", asset=2, policy=BADGE_POLICY
    )
    builder.rule(
        "tié/d",
        "token",
        "largest_token",
        positive_only=True,
        asset=3,
        symbol="UNQUOTED",
    )
    builder.rule(
        "tié/d", "coin", "coin_and_tokens", labels=('a,"b"', "é"), asset=1, decimals=4
    )
    builder.rows["multi_asset"] = [(n, BADGE_POLICY, b"\xff" * (n - 4)) for n in (4, 5)]
    builder.rows["multi_asset"] += [(n, bytes([n]) * 28, b"same") for n in (1, 2, 3, 8)]
    builder.rows["ma_tx_mint"] = [(1, 1, MAX_AMOUNT, 1), (2, 3, 9, 1), (3, 7, 9, 1)]
    builder.rows["ma_tx_mint"].append((9, 1, -5, 2))


def _add_dirty_chain(builder: LedgerBuilder, rng: random.Random, num_txs: int) -> None:
    boundaries = [
        "2023-09-20",
        "2023-12-01",
        "2024-01-01",
        "2024-06-10",
        "2024-07-01",
        "2024-10-01",
    ]
    times = [
        datetime.fromisoformat(time)
        for time in [*boundaries, "2024-03-10 02:30", "2024-02-15"]
    ]
    times += [time - timedelta(microseconds=1) for time in times] + times[:2]
    times += [
        datetime(2023, 1, 1) + timedelta(days=730 * rng.random()) for _ in range(45)
    ]
    times.sort()
    times[20], times[24] = times[24], times[20]
    for block_index, time in enumerate(times):
        builder.block(3 * block_index, time)

    def make_output(address: str) -> tuple:
        typical_values = [rng.randrange(10**digits) for digits in range(3, 9)]
        value = rng.choice([0, 5, 5, MAX_AMOUNT, *typical_values])
        asset_ids = rng.sample(range(1, 7), rng.choice([0, 0, 0, 1, 1, 3]))
        return (
            address,
            value,
            {n: rng.choice([0, 1, 77, MAX_AMOUNT]) for n in asset_ids},
        )

    user_addresses = _WALLETS + ["exchange"] * 12 + _UNTRACKED_ADDRESSES
    unspent: dict[str, list[tuple]] = {}
    for tx_index in range(num_txs):
        tx_id = 2**33 + 7 * tx_index - (100 if tx_index % 41 == 40 else 0)
        funders = [rng.choice(_TREASURIES if tx_index % 2 else user_addresses)]
        funders += rng.sample(
            user_addresses, rng.choice([0, 0, 1] if tx_index % 2 else [0] * 9 + [1])
        )
        payees = rng.choices(user_addresses, k=rng.choice([0, 1, 1, 2, 9]))
        payees += [funder for funder in funders if rng.random() < 0.8]
        payees += rng.sample(_TREASURIES, rng.choice([0, 0, 1, 2]))
        payees += [
            f"twin{n}"
            for n in (1, 2, 3)
            if tx_index % 20 == 0 and rng.random() < 1.6 / n
        ]
        payees += ["once"] * (tx_index == num_txs - 9)
        input_addresses = funders * rng.choice([1, 2])
        spends = [
            unspent[funder].pop() for funder in input_addresses if unspent.get(funder)
        ]
        block_id = 3 * (
            tx_index * len(times) // num_txs - (4 if tx_index % 53 == 52 else 0)
        )
        builder.tx(
            tx_id,
            block_id,
            spends,
            map(make_output, payees),
            fee=rng.choice([0, 170_000]),
        )
        for index, address in enumerate(payees):
            unspent.setdefault(address, []).append((tx_id, index))

    for symbol in ("COIN", "COIN", "OWN", "A", "coin"):
        for time in rng.choices(times[8:], k=40):
            quote_time = time - timedelta(seconds=rng.choice([0, 0, 0.5, 4000]))
            usd = rng.choice(
                [None, "0", "-1", "0.25", "0.00000001", "9999999999.99999999", "2"]
            )
            builder.quote(
                symbol,
                quote_time,
                usd,
                quote_time + timedelta(days=rng.choice([0, 0, 3])),
            )
    builder.rows["price_ticks"] += builder.rows["price_ticks"][:20]


def _add_dirty_histories(builder: LedgerBuilder, rng: random.Random) -> None:
    block_by_tx = {tx_id: block_id for tx_id, _, block_id, _ in builder.rows["tx"]}

    def make_line(tx_id: int) -> str | None:
        digest = txid(tx_id)
        block = block_by_tx[tx_id]
        time = "2024-03-10 02:30:00"
        if rng.random() < 0.5:
            return f"{digest},{block},{time}"
        hashes = [
            digest.upper(),
            rf"\x{digest}",
            rf"\X{digest}",
            f" {digest}",
            f"{digest}\n",
        ]
        hashes += [r"\x", digest[:-1], digest[:-2], f'"{digest}"']
        hashes += ["g" + digest[1:], "é" + digest[2:], ""]
        block_ids = [f"00{block}", max(block - 3, 0), f"-{block}", f" {block}"]
        block_ids += ["9" * 19, "", "\N{ARABIC-INDIC DIGIT THREE}", "7\n"]
        times = [
            "",
            "2024-02-30 00:00:00",
            "2024-1-1 0:0:0",
            f"{time}\r",
            f"{time},a note",
        ]
        fields = zip((digest, block, time), (hashes, block_ids, times))
        malformed_line = ",".join(
            str(rng.choice([valid, rng.choice(variants)])) for valid, variants in fields
        )
        junk_lines = [None, "", " ", HEADER, digest, f"{txid(1)},1,{time}"]
        return rng.choice([malformed_line] * 12 + junk_lines)

    for wallet in [*_WALLETS[:4], *_WALLETS[7:], "s1"]:
        incoming_tx_ids = [row[1] for row in builder.rows["tx_out"] if row[3] == wallet]
        saved_tx_ids = [
            tx_id
            for tx_id in incoming_tx_ids[: len(incoming_tx_ids) * 2 // 3]
            if rng.random() < 0.9
        ]
        saved_tx_ids += saved_tx_ids[:3] + rng.sample(sorted(block_by_tx)[:60], 3)
        builder.history(
            wallet,
            *[HEADER] * rng.choice([0, 1, 1]),
            *map(make_line, reversed(saved_tx_ids)),
        )
    program_tx_ids = [
        row[1] for row in builder.rows["tx_out"] if row[3] == "stake_coin"
    ]
    builder.history("w3", HEADER).history(
        "w4", HEADER, *(f"{txid(n)},0," for n in program_tx_ids)
    )
    builder.history("never paid", HEADER, *(f"{txid(n)},x" for n in program_tx_ids[:5]))


def build_dirty_ledger(seed: int, num_txs: int = 400) -> LedgerBuilder:
    """Build a random ledger with the data quality issues of real exports and hand-edited files.

    Rows are missing, ids and times are out of order, amounts reach 2^64 - 1, times fall on period
    boundaries and in a daylight-saving gap, and the outputs are skewed toward one address.
    """
    builder = LedgerBuilder()
    rng = random.Random(seed)
    _add_dirty_tracker_files(builder)
    _add_dirty_chain(builder, rng, num_txs)
    _add_dirty_histories(builder, rng)
    for table, rows in builder.rows.items():
        rng.shuffle(rows)
        if table in ("chain_block", "tx", "tx_out", "tx_in"):
            del rows[: len(rows) // 30]
    return builder


def write_long_chain(spark: SparkSession, folder: Path, num_txs: int) -> str:
    """Write a chain in which each tx spends the previous tx's change and pays a unique address.

    One tx in 100 belongs to the staking program and pays the wallet ``member``. Every output has a
    token, and the tables are written in chain order.
    """
    builder = LedgerBuilder().wallets("member").watch("staking", "token", "treasury")
    builder.rule("staking", "token", "coin_and_tokens", asset=1).rows.update(
        multi_asset=[(1, BADGE_POLICY, b"T")], ma_tx_mint=[(1, 1, 1, 0)]
    )
    payee = "if(id % 200 < 2, if(id % 2 = 0, 'member', 'treasury'), md5(string(id)))"
    table_specs = {
        "chain_block": (
            num_txs // 10,
            "id",
            "TIMESTAMP_NTZ'2024-01-01' + id * INTERVAL 1 MINUTE",
        ),
        "tx": (num_txs, "id", "unhex(sha2(string(id), 256))", "id div 10", "0"),
        "tx_out": (2 * num_txs, "id", "id div 2", "int(id % 2)", payee, "id"),
        "tx_in": (num_txs - 1, "id + 1", "id", "1"),
        "ma_tx_out": (2 * num_txs, "id", "1", "id % 7"),
    }
    for table, (row_count, *column_exprs) in table_specs.items():
        del builder.rows[table]
        schema = StructType.fromDDL(TABLES[table])
        df = (
            spark.range(row_count, numPartitions=1)
            .selectExpr(*column_exprs)
            .toDF(*schema.names)
        )
        df.to(schema).write.parquet(f"{folder}/{table}.parquet")
    return builder.write(folder)
