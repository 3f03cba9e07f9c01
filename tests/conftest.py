from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from chaintally import Inputs, build_session
from chaintally.operators.addresses import SHORT_LIST_SETTING
from tests.ledgers import (
    LONG_CHAIN_TXS,
    LedgerBuilder,
    write_long_chain,
    build_dirty_ledger,
    build_example_ledger,
)
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    # A zone with daylight saving exposes any timestamp converted through the session time zone.
    session = build_session(
        "chaintally tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force large-table query plans by disabling size-based broadcasts and partition coalescing."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        SHORT_LIST_SETTING: "0",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_data() -> str:
    """The folder that holds the sample tables in three sizes."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    return build_dirty_ledger(seed=7).write(tmp_path_factory.mktemp("untidy"))


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return build_example_ledger().write(tmp_path_factory.mktemp("worked"))


@pytest.fixture(scope="session")
def long_dir(spark, tmp_path_factory) -> str:
    return write_long_chain(spark, tmp_path_factory.mktemp("long"), LONG_CHAIN_TXS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return LedgerBuilder().wallets("w").write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def worked(spark, worked_dir, tmp_path) -> Inputs:
    """Inputs for the example ledger, with a history folder that does not exist yet."""
    return Inputs.in_folder(spark, worked_dir).reopened(
        history_path=str(tmp_path / "history")
    )


@pytest.fixture
def untidy(spark, untidy_dir) -> Inputs:
    return Inputs.in_folder(spark, untidy_dir)


@pytest.fixture
def load(spark, tmp_path_factory):
    """Return a function that writes a ``LedgerBuilder``'s tables and loads them as job inputs."""
    return lambda builder: Inputs.in_folder(
        spark, builder.write(tmp_path_factory.mktemp("ledger"))
    )


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def stored_steps(spark, monkeypatch) -> list:
    """Record the intermediate DataFrames that a job writes as Parquet, for a test to inspect."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs
