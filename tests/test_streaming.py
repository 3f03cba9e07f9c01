"""Tests for streaming jobs with late-arriving data, restarts and failures between writes."""

from __future__ import annotations

import itertools
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from chaintally.errors import InputError
from chaintally.sources.schemas import TABLES
from chaintally.streaming import balances, histories, prices, rewards
from chaintally.streaming.chain_tip import CHAIN_EVENTS, follow_chain_tip
from chaintally.streaming.feeds import run_stream, read_feed_stream, replay_table
from tests.ledgers import (
    LedgerBuilder,
    txid,
    build_dirty_ledger,
    build_example_ledger,
    write_rows,
)
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    collect_sorted,
    stopping_at_commit,
)

# Maps each query name to (job function, source tables, whether the job takes an Inputs argument,
# number of commits per micro-batch).
JOBS = {
    "history_stream": (histories.follow_outputs, ["tx_out"], True, 1),
    "late_block_history_stream": (
        histories.follow_separate_feeds,
        ["tx_out", "tx", "chain_block"],
        True,
        3,
    ),
    "saved_history_stream": (histories.follow_uploads, ["history_lines"], False, 2),
    "reward_stream": (rewards.follow_txs, ["tx"], True, 1),
    "program_activity_stream": (rewards.follow_program_activity, ["tx_out"], True, 1),
    "wallet_balance_stream": (balances.follow_balances, ["tx_out", "tx_in"], True, 2),
    "daily_price_stream": (prices.follow_prices, ["price_ticks"], False, 3),
}


class Feed:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = itertools.count()
        self.stream = read_feed_stream(spark, str(folder), schema)

    def deliver(self, rows) -> None:
        # Write to a hidden file and rename it, so a running job never reads a partial file.
        staging_path = self.folder / ".landing"
        write_rows(staging_path, self.schema, rows)
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")


@pytest.mark.parametrize("name", JOBS)
def test_recovers_from_failure_before_last_commit_of_batch(
    spark, untidy, untidy_dir, tmp_path, name
):
    job, tables, takes_inputs, commits_per_batch = JOBS[name]
    rows = build_dirty_ledger(seed=7).rows
    feeds = {table: Feed(spark, tmp_path / table, TABLES[table]) for table in tables}
    job_args = [feed.stream for feed in feeds.values()] + [untidy] * takes_inputs

    def deliver_and_run(batch_index: int):
        for table, feed in feeds.items():
            feed.deliver(rows[table][batch_index::3])
        return job(*job_args, str(tmp_path / "job"))

    deliver_and_run(0)
    with stopping_at_commit(commits_per_batch):
        deliver_and_run(1)
    assert_matches_sql(deliver_and_run(2), untidy_dir, STATEMENTS[name])


@pytest.mark.parametrize("order", [None, "id"])
def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, untidy, tmp_path, order
):
    batches = []
    stream_df = replay_table(spark, untidy.ledger_path, "tx", order)
    run_stream(
        stream_df,
        str(tmp_path),
        lambda batch_df, _: batches.append(collect_sorted(batch_df, "id")),
    )
    delivered_rows = [row for batch in batches for row in batch]
    assert len(batches) == 3
    assert (delivered_rows if order else sorted(delivered_rows)) == collect_sorted(
        untidy.ledger.txs, "tx_id"
    )


def test_late_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    feed = Feed(spark, tmp_path / "feed", "id bigint")
    processed_rows = []
    for file_index, age_days in enumerate([0, 400]):
        feed.deliver([(file_index,)])
        mtime = time.time() - age_days * 86400
        os.utime(feed.folder / f"{file_index}.parquet", (mtime, mtime))
        run_stream(
            feed.stream,
            str(tmp_path / "job"),
            lambda batch_df, _: processed_rows.extend(collect_sorted(batch_df)),
        )
    assert processed_rows == [(0,), (1,)]


def test_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    (tmp_path / "job/daily_prices").mkdir(parents=True)
    feed = Feed(spark, tmp_path / "feed", TABLES["price_ticks"])
    with pytest.raises(InputError, match="no progress"):
        prices.follow_prices(feed.stream, str(tmp_path / "job"))


def test_running_job_picks_up_new_ledger_rows(spark, load, tmp_path):
    def wait_for_commit(batch_id: str) -> None:
        deadline = time.monotonic() + 120
        while not list(tmp_path.glob(f"job/progress/commits/{batch_id}")):
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    ledger_dir = tmp_path / "ledger"
    builder = (
        LedgerBuilder().wallets("w").block(1, "2024-01-01").tx(1, 1, [], [("w", 1)])
    )
    inputs = load(builder).reopened(ledger_path=builder.write(ledger_dir))
    feed = Feed(spark, tmp_path / "feed", TABLES["tx_out"])
    feed.deliver(builder.rows["tx_out"])
    with ThreadPoolExecutor() as pool:
        job_args = (feed.stream, inputs, str(tmp_path / "job"), "100 milliseconds")
        job_future = pool.submit(histories.follow_outputs, *job_args)
        try:
            wait_for_commit("0")
            builder.block(2, "2024-01-02").tx(2, 2, [], [("w", 1)]).write(ledger_dir)
            feed.deliver(builder.rows["tx_out"][1:])
            wait_for_commit("1")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted(job_future.result(), "tx_hash") == [(txid(1),), (txid(2),)]


def test_output_stays_pending_until_tx_and_block_arrive(spark, worked, tmp_path):
    rows = LedgerBuilder().block(5, "2024-01-01").tx(1, 5, [], [("w", 1)]).rows
    tables = ["tx_out", "tx", "chain_block"]
    feeds = {table: Feed(spark, tmp_path / table, TABLES[table]) for table in tables}
    observed_states = []
    for table, feed in feeds.items():
        feed.deliver(rows[table])
        streams = (source.stream for source in feeds.values())
        history_df = histories.follow_separate_feeds(
            *streams, worked, str(tmp_path / "job")
        )
        observed_states += collect_sorted(history_df, "status", "block_id", "timestamp")
    assert observed_states == [
        ("waiting_tx", None, None),
        ("waiting_block", 5, None),
        ("complete", 5, datetime(2024, 1, 1)),
    ]


def test_correction_lowers_daily_high_and_invalid_ticks_are_quarantined(
    spark, tmp_path
):
    builder = (
        LedgerBuilder()
        .quote("A", "2024-01-01 09:00", "2")
        .quote("A", "2024-01-01 10:00", "90")
    )
    builder.quote("A", "2024-01-01 10:00", "3", "2024-01-04").quote(
        "A", "2024-01-01 11:00", "-1"
    )
    feed = Feed(spark, tmp_path / "feed", TABLES["price_ticks"])
    for start, high in [(0, 90), (2, 3)]:
        feed.deliver(builder.rows["price_ticks"][start : start + 2])
        daily_prices_df = prices.follow_prices(feed.stream, str(tmp_path / "job"))
        assert collect_sorted(
            daily_prices_df, "open_usd", "high_usd", "close_usd", "quotes"
        ) == [(2, high, high, 2)]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/job/rejected"), "usd") == [
        (-1,)
    ]


def test_rollback_withdraws_entries_and_new_block_reemits_them(
    spark, worked, load, tmp_path
):
    feed = Feed(spark, tmp_path / "feed", CHAIN_EVENTS)
    job_dir = str(tmp_path / "job")

    def run_and_collect_rewards(inputs):
        entries_df = follow_chain_tip(feed.stream, inputs, job_dir).filter(
            "entry = 'reward'"
        )
        return collect_sorted(entries_df, "txid", "block_id", "status")

    feed.deliver([(block, "forward", block) for block in (1, 2, 3, 4)])
    unaffected_rows = [(txid(2), 2, "live"), (txid(4), 3, "live")]
    assert run_and_collect_rewards(worked) == [*unaffected_rows, (txid(7), 4, "live")]

    fork_builder = build_example_ledger().block(7, "2024-02-16")
    fork_builder.rows["tx"][6] = (7, bytes.fromhex(txid(7)), 7, 0)
    inputs = load(fork_builder)
    feed.deliver([(5, "forward", 5), (6, "rollback", 3), (7, "forward", 7)])
    with stopping_at_commit(3):
        run_and_collect_rewards(inputs)
    assert run_and_collect_rewards(inputs) == [
        *unaffected_rows,
        (txid(7), 4, "withdrawn"),
        (txid(7), 7, "live"),
    ]
    withdrawn_df = spark.read.parquet(f"{job_dir}/withdrawn").filter(
        "entry = 'history'"
    )
    assert collect_sorted(withdrawn_df, "txid") == [(txid(6),), (txid(7),)]

    feed.deliver([(2, "rollback", 1)])
    with pytest.raises(Exception, match="arrived after a later one"):
        run_and_collect_rewards(inputs)


def test_duplicate_chain_events_are_ignored(spark, worked, tmp_path):
    feed = Feed(spark, tmp_path / "feed", CHAIN_EVENTS)
    events = [(1, "forward", 1), (2, "rollback", 1), (3, "forward", 2)]
    for batch in (events * 2, events[1:]):
        feed.deliver(batch)
        entries_df = follow_chain_tip(feed.stream, worked, str(tmp_path / "job"))
        assert collect_sorted(
            entries_df.filter("entry = 'reward'"), "txid", "status"
        ) == [(txid(2), "live")]


def test_job_fails_when_feed_file_is_missing_column(spark, worked, tmp_path):
    feed = Feed(spark, tmp_path / "feed", TABLES["tx_out"])
    feed.schema = feed.schema.replace("address", "addr")
    feed.deliver(build_example_ledger().rows["tx_out"])
    with pytest.raises(Exception, match="0.parquet has no value for address"):
        histories.follow_outputs(feed.stream, worked, str(tmp_path / "job"))
    assert not list(tmp_path.glob("job/history/_commits/*"))
